"""Running maximum along an ordered key, without one task per group.

A window over a whole group (a file, a topic partition) puts the group in a
single task, and one group can hold a large share of all rows. A running
maximum is associative, so it is computed in three bounded steps instead:

1. inside buckets of ``width`` consecutive order values, a window gives the
   maximum of earlier rows (at most ``width`` rows per window);
2. each bucket's own maximum is carried across the buckets of a
   super-bucket of ``width`` buckets (at most ``width`` rows per window);
3. each super-bucket's maximum is carried across the group's super-buckets
   (one row per ``width * width`` order values).

A row's result is the greatest of the three.

Windows stay small as long as the order values are dense (line numbers,
Kafka offsets); very sparse values would put few rows in each bucket and
many super-buckets in the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def max_before(
    df: DataFrame, group: list[str], order: str, value: str, out: str, width: int = BUCKET_WIDTH, drop_copies: bool = False
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` of rows earlier in ``order`` within ``group``.

    ``order`` values are integers, unique within a group. With
    ``drop_copies`` rows may be repeated exactly: copies go in the same shuffle
    that brings each bucket together.
    """
    base = df.withColumn("_b1", F.floor(F.col(order) / width))
    if drop_copies:
        base = base.repartition(*group, "_b1").distinct()
    base = base.withColumn("_b2", F.floor(F.col("_b1") / width))
    before = Window.partitionBy(*group, "_b1").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("_local", F.max(value).over(before))

    # Counting the rows keeps both uses of them alike, so that Spark shuffles them once.
    buckets = base.groupBy(*group, "_b2", "_b1").agg(F.max(value).alias("_m1"), F.count(F.lit(1)).alias("_n")).where("_n > 0").drop("_n")
    in_b2 = Window.partitionBy(*group, "_b2").orderBy("_b1").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_p1", F.max("_m1").over(in_b2))

    supers = buckets.groupBy(*group, "_b2").agg(F.max("_m1").alias("_m2"))
    in_group = Window.partitionBy(*group).orderBy("_b2").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.withColumn("_p2", F.max("_m2").over(in_group)).select(*group, "_b2", "_p2")

    # Every bucket has its super-bucket. An inner join would filter one side's scan for nulls and so part it from the other.
    carry = buckets.join(supers, [*group, "_b2"], "left").select(*group, "_b1", F.greatest("_p1", "_p2").alias("_carry"))
    joined = rows.join(carry, [*group, "_b1"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_b1", "_b2", "_local", "_carry")


def sum_before(df: DataFrame, group: list[str], order: str, value: str, out: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows earlier in ``order`` within ``group``, 0 for the first.

    ``order`` values are integers, unique within a group. One window adds up
    within buckets of ``width`` order values, another over the buckets' sums.
    """
    base = df.withColumn("_b", F.floor(F.col(order) / width))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    buckets = base.groupBy(*group, "_b").agg(F.sum(value).alias("_s")).select(
        *group, "_b", F.coalesce(F.sum("_s").over(earlier(*group).orderBy("_b")), F.lit(0)).alias("_carry")
    )
    local = F.coalesce(F.sum(value).over(earlier(*group, "_b").orderBy(order)), F.lit(0))
    return base.withColumn("_local", local).join(buckets, [*group, "_b"]).withColumn(out, F.col("_local") + F.col("_carry")).drop("_b", "_local", "_carry")
