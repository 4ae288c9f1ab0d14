"""Result tables of streams: run a stream over all records there are, then read what it wrote.

Every trigger writes its rows to a folder named after its number. A trigger
that is repeated after a failure writes the same folder again, so nothing
counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quillcount.session import new_work_dir


def run_stream(rows: DataFrame, output_mode: str, label: str) -> DataFrame:
    """What the stream ``rows`` gives until no record is left, with each row's ``trigger``."""
    spark, work = rows.sparkSession, new_work_dir(rows.sparkSession, label)

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/rows/trigger={number}")

    # A stream without records has no trigger, but a table all the same.
    write(spark.createDataFrame([], rows.schema), -1)
    query = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(StructType([*rows.schema.fields]).add("trigger", LongType())).parquet(f"{work}/rows")


def latest_rows(totals: DataFrame, keys: list[str], label: str) -> DataFrame:
    """The last row of each key of a running aggregation; each trigger writes only the keys it changed."""
    values = [c for c in totals.columns if c not in keys]
    changes = run_stream(totals, "update", label)
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(F.lit(1).alias("one"), *values), "trigger").alias("last"))
    return last.select(*keys, *(F.col("last")[c].alias(c) for c in values))


def last_trigger(rows: DataFrame) -> DataFrame:
    """The rows of the last trigger of a stream that writes its whole result each time."""
    last = rows.agg(F.max("trigger").alias("trigger"))
    return rows.join(F.broadcast(last), "trigger", "left_semi").drop("trigger")
