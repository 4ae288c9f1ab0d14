"""Corpus sources: line tables, text folders, folder listings and document tables.

A corpus reaches the engine in one of three shapes:

* a *line table* ``(file_path, line_no, line)`` as a line reader produced
  it, possibly with files ingested twice (exact repeated rows);
* a *folder of text files*, read with ``spark.read.text``;
* a *document table* with one text per row, each row standing for a file.

All three end as the same ``(file_path, line_no, line)`` shape so the rest of
the engine never cares where lines came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.functions.text import (
    is_hidden_path,
    is_kept_line,
    split_text_lines,
    strip_bom_and_cr,
)


#: Text of small files that a task reads.
BYTES_PER_TASK = 1 << 25
#: Lines of a file that stay together when repeated lines are removed.
LINES_TOGETHER = 1024


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def clean_corpus_lines(raw: DataFrame, kept_only: bool = False, dedup: bool = True) -> DataFrame:
    """One row per line of a non-hidden file, as ``(file_path, line_no, line)``.

    Hidden files (base name starting with ``_`` or ``.``) are skipped, as file
    readers skip them. A leading byte-order mark and one trailing CR are
    removed. Files ingested twice repeat rows exactly, so the rows are
    hash-partitioned on the file and a run of its line numbers, and made
    distinct inside each partition: one shuffle, with no map-side hash table
    over the text (copies of a file sit in different input splits, so
    combining before the shuffle would save almost nothing). Runs of lines
    spread a file holding a large share of all lines over every reducer,
    yet keep its words close, so that later counts per file combine most of
    them before they are moved. With
    ``kept_only`` the line filter runs before the shuffle so dropped lines
    are never moved. Queries that only ask which phrases or words occur (not
    how often) pass ``dedup=False``: their own distinct or max absorbs the
    repeats, and the full-text shuffle is skipped.
    """
    df = raw.where(~is_hidden_path(F.col("file_path"))).select(
        "file_path", "line_no", strip_bom_and_cr(F.col("line")).alias("line")
    )
    if kept_only:
        df = df.where(is_kept_line(F.col("line")))
    if not dedup:
        return df
    df = df.withColumn("_run", F.floor(F.col("line_no") / LINES_TOGETHER))
    return df.repartition("file_path", "_run").distinct().drop("_run")


def count_listed_files(listing: DataFrame) -> DataFrame:
    """Files a corpus run processes: non-hidden entries of a folder listing.

    Empty files count, as do files whose every line the filter drops.
    """
    return listing.where(~is_hidden_path(F.col("file_path"))).agg(
        F.count(F.lit(1)).cast("bigint").alias("files_processed")
    )


def read_text_folder(spark: SparkSession, files_path: str) -> tuple[DataFrame, int]:
    """Lines of every file under a path or glob, and the number of files.

    ``spark.read.text`` splits at LF, CR and CRLF, drops a UTF-8 byte-order
    mark at the start of a file and skips hidden files. The file count comes
    from the scan's file index (driver metadata only), which lists zero-byte
    files too.
    """
    if files_path is None or files_path == "":
        raise ValueError("files path must not be empty")
    reader = spark.read.text(files_path)
    # The length of the driver's own array; the names stay there.
    n_files = len(reader._jdf.inputFiles())
    lines = reader.select(
        F.input_file_name().alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    # Spark gives a task few small files, whose words would hardly combine before they are moved.
    n_bytes = int(reader._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return lines.coalesce(spark.sparkContext.defaultParallelism + n_bytes // BYTES_PER_TASK), n_files


def document_lines(docs: DataFrame, id_col: str, text_col: str, extra: list[str] | None = None) -> DataFrame:
    """Lines of each document text as ``(id_col, *extra, line_no, line)``.

    Each row counts as one file; its text splits at CRLF, CR or LF, a final
    terminator starts no line and a null text has none.
    """
    keep = [id_col] + list(extra or [])
    exploded = docs.select(*keep, text_col).select(
        *keep, F.posexplode(split_text_lines(F.col(text_col))).alias("pos", "line")
    )
    return exploded.select(*keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
