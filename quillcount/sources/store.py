"""Keyed result tables stored as versioned Parquet snapshots.

A table lives in a folder of versions ``v=00000001``, ``v=00000002``, ...;
Spark writes a ``_SUCCESS`` marker only when a version's write commits, so
readers take the newest version that has one and never see a half-written
table. An upsert reads the current version and writes the next, so a job
never overwrites the data it is reading. One writer per table is assumed.

A plain Parquet dataset (no version folders) is read as the table's only
version, and a missing folder reads as an empty table: no history yet.

Each upsert rewrites the table. The corpus jobs therefore write only the keys
that they changed (``quillcount.sources.changes``). Where a catalog with
``MERGE INTO`` is available (Delta Lake, Iceberg) ``merge_into`` expresses the
same upsert in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType


PHRASE_SIZE_SCHEMA = StructType([StructField("phrase", StringType()), StructField("size", IntegerType())])
WORD_SIZE_SCHEMA = StructType([StructField("word", StringType()), StructField("size", IntegerType())])
WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str, committed_only: bool = True) -> tuple[bool, list[int]]:
    """Whether the folder exists, and its (committed) version numbers."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False, []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            if not committed_only or fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[len(_VERSION_PREFIX):]))
    return True, sorted(found)


def next_version(spark: SparkSession, path: str) -> int:
    """A version number above every existing folder, even one a failed write left."""
    _, every = _versions(spark, path, committed_only=False)
    return (every[-1] if every else 0) + 1


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_VERSION_PREFIX}{version:08d}"


def numbered_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers that follow ``prefix`` in the names of the folders below ``path``."""
    fs, hpath = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [int(name[len(prefix):]) for name in names if name.startswith(prefix)]


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def current_version(spark: SparkSession, path: str) -> int:
    """Newest committed version, 0 when the table has none."""
    _, versions = _versions(spark, path)
    return versions[-1] if versions else 0


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table's newest committed version, or an empty table when missing."""
    exists, versions = _versions(spark, path)
    if versions:
        return spark.read.schema(schema).parquet(version_path(path, versions[-1]))
    # A folder that holds only versions whose write never finished has no rows yet.
    if exists and not _versions(spark, path, committed_only=False)[1] and _fs(spark, path)[0].listStatus(_fs(spark, path)[1]):
        df = spark.read.parquet(path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.createDataFrame([], schema)


def upsert_rows(current: DataFrame, rows: DataFrame, key: str | list[str]) -> DataFrame:
    """``current`` with every key of ``rows`` replaced by its row in ``rows``.

    Stored keys the new rows do not carry keep their stored values (a NULL
    count included); new keys are added. Keys are unique on both sides, so
    the anti join has no hot key. Spark broadcasts the new keys
    if their measured size is small.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return current.join(rows.select(*keys), keys, "left_anti").unionByName(rows.select(*current.columns))


def upsert_table(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key: str | list[str],
    schema: StructType,
    base: DataFrame | None = None,
) -> int:
    """Upsert ``rows`` into the table at ``path`` and return the new version.

    The table is created when missing. ``base`` seeds a table that has no
    version yet (for example, a table inherited from an earlier system).
    Writing the same rows twice gives the same table.
    """
    version = current_version(spark, path)
    if version == 0 and base is not None:
        current = base.select(*[base[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        current = scan_table(spark, path, schema)
    typed = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    merged = upsert_rows(current, typed, key)
    target = next_version(spark, path)
    merged.write.mode("errorifexists").parquet(version_path(path, target))
    return target


def write_table(spark: SparkSession, path: str, rows: DataFrame, schema: StructType) -> int:
    """Replace the table's contents with ``rows`` as a new version."""
    target = next_version(spark, path)
    rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
        "errorifexists"
    ).parquet(version_path(path, target))
    return target


def scan_catalog_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """A catalog table (or view) by name, or an empty table when it does not exist."""
    if spark.catalog.tableExists(name):
        df = spark.table(name)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.createDataFrame([], schema)


def merge_into(spark: SparkSession, table: str, rows: DataFrame, key: str) -> None:
    """Upsert into a catalog table that supports ``MERGE INTO`` (Delta, Iceberg)."""
    view = f"_upsert_rows_{abs(hash((table, key)))}"
    rows.createOrReplaceTempView(view)
    spark.sql(
        f"MERGE INTO {table} t USING {view} s ON t.`{key}` = s.`{key}` "
        "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )
