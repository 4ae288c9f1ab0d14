"""Record streams: a Kafka topic, or files of records with the same schema.

Both give the record schema of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so
every transform downstream works on either, and on static tables of
records as well.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from quillcount.functions.text import decode_utf8

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RECORD_KEY = ["topic", "partition", "offset"]

_GLOB_CHARS = set("*?[{")


def as_glob(path: str) -> str:
    """A path the file stream source can list.

    The file source lists folders and globs; a single file is given as a
    one-file glob by bracketing its last character.
    """
    if any(c in _GLOB_CHARS for c in path) or path.endswith("/"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def kafka_options(
    bootstrap_servers: str, topic: str, starting_offsets: str | dict = "latest", **options: str
) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription to ``topic``.

    ``starting_offsets`` is ``latest``, ``earliest``, a JSON string, or a
    mapping of partition to offset.
    """
    if not topic:
        raise ValueError("topic must not be empty")
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        **{k: str(v) for k, v in options.items()},
    }


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | dict = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic`` with Spark's Kafka source (its jar must be on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic, starting_offsets, **options)).load()


def record_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records from Parquet files under ``path`` (a folder, glob or file), as a stream."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def subscribed(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, as a subscription to it would deliver them."""
    if not topic:
        raise ValueError("topic must not be empty")
    return records.where(F.col("topic") == topic)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; repeated deliveries are exact copies.

    On a stream this keeps every key seen in the state store (no watermark,
    since late records must still count). On a table the records are
    hash-partitioned on their key and made distinct inside each partition,
    one shuffle with no map-side hash table over the values.
    """
    if records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    return records.repartition(*RECORD_KEY).distinct()


def record_lines(records: DataFrame) -> DataFrame:
    """Lines of text from records: null values dropped, bytes decoded as UTF-8.

    Each maximal invalid byte sequence becomes U+FFFD; a value holding
    newlines stays one line.
    """
    return records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("line")
    )


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after each partition's committed position.

    ``positions`` holds ``(topic, partition, next_offset)``; a partition with
    no row starts at its smallest offset, so idle and new partitions need none.
    """
    committed = positions.select("topic", "partition", "next_offset").dropDuplicates(["topic", "partition"])
    joined = records.join(committed, ["topic", "partition"], "left")
    return joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")
