"""Top-k lists and rank ids.

Ties are always broken by ascending text; Spark compares strings by their
UTF-8 bytes, which is the order the lists promise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
    keeps only its own best ``k`` rows, so at most ``k`` rows per task reach
    the final merge. The rank is numbered over those ``k`` rows only.
    """
    if k <= 0:
        return df.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with a 1-based ``rank``.

    A ``row_number() <= k`` filter lets Spark insert a partial window group
    limit before the shuffle: each task keeps at most ``k`` rows per group,
    so a group holding a third of all rows does not land whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def dense_ids(df: DataFrame, order: list[Column], id_col: str, checkpoint: bool = True) -> DataFrame:
    """Number rows 1..N in ``order`` without moving all rows into one task.

    The rows are range-partitioned and sorted in parallel; each row gets its
    position inside its partition, and a prefix sum over the per-partition
    row counts (one row per partition, a proven small side) gives the
    partition's offset. The sorted, numbered rows are checkpointed so both
    uses see one materialization.
    """
    ordered = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = ordered.checkpoint(eager=True) if checkpoint else ordered
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = ordered.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return out.select((F.col("_offset") + local + 1).cast("bigint").alias(id_col), *cols)
