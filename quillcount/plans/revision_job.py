"""Keep the stored tables right as files of the corpus are revised, withdrawn or added.

The store keeps the text it has counted in one folder for each file, as the
corpus does. A run over revisions reads only the folders of the revised
files. It takes their old text out of the counts, adds the new one, and
deletes the keys that no text holds any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.functions.text import is_hidden_path
from quillcount.operators.corpus import keyed_items, trim_lines
from quillcount.operators.revisions import latest_revisions, lines_of
from quillcount.plans.batch_job import RUN_TABLES_SQL, read_store_tables, run_batch_job, tables_as_rows
from quillcount.plans.corpus_tables import corpus_lines, count_files
from quillcount.plans.revised_corpus import REVISED_CTES_SQL
from quillcount.session import new_work_dir, written
from quillcount.sources.changes import append_changes, next_run, values_before
from quillcount.sources.corpus import clean_corpus_lines, read_table
from quillcount.sources.file_texts import file_key, read_text, write_text


def text_before(spark: SparkSession, store_dir: str, run: int, paths: DataFrame) -> DataFrame:
    """The lines that the files in ``paths`` held before ``run``; other files are not read.

    Every run leaves a row without a line for each file it replaced.
    """
    names = paths.where(~is_hidden_path(F.col("file_path"))).select(file_key())
    text = read_text(spark, store_dir).where(F.col("run") < run).join(names, "file_key", "left_semi")
    newest = text.groupBy("file_key").agg(F.max("run").alias("run"))
    return text.join(newest, ["file_key", "run"], "left_semi").where("line is not null")


def apply_revisions(spark: SparkSession, revisions: DataFrame, store_dir: str, run: int) -> None:
    """Bring the tables of a store up to date with the last revision of each file.

    ``run`` must be above the numbers of all earlier runs. A run that broke
    off is repeated under its own number and then counts once.
    """
    paths = written(revisions.select("file_path").distinct(), "revised-paths")
    new = clean_corpus_lines(lines_of(latest_revisions(revisions)), kept_only=True, dedup=False)
    marks = paths.where(~is_hidden_path(F.col("file_path"))).select(
        "file_path", F.lit(0).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line")
    )
    write_text(new.unionByName(marks), store_dir, run)
    added = read_text(spark, store_dir).where((F.col("run") == run) & F.col("line").isNotNull())
    both = text_before(spark, store_dir, run, paths).select("line", F.lit(-1).alias("sign")).unionByName(added.select("line", F.lit(1).alias("sign")))
    change = keyed_items(trim_lines(both, keys=["sign"]), ["sign"]).groupBy("kind", "key").agg(F.sum(F.col("sign") * F.col("count")).alias("change"))
    value = F.coalesce("value", F.lit(0)) + F.col("change")
    totals = change.where("change <> 0").join(values_before(spark, store_dir, run), ["kind", "key"], "left")
    append_changes(store_dir, totals.select("kind", "key", F.when(value > 0, value).alias("value")), run)


def count_corpus(spark: SparkSession, lines: DataFrame, files: int, store_dir: str) -> None:
    """Fill an empty store with the text ``(file_path, line_no, line)`` and its tables."""
    run = next_run(spark, store_dir)
    write_text(lines, store_dir, run)
    run_batch_job(spark, read_text(spark, store_dir).where(F.col("run") == run), files, store_dir)


def revise_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three tables after a batch run over the corpus and a run over all revisions of its files."""
    store_dir = new_work_dir(spark, "revised-store")
    files = count_files(spark, tables_dir).first()["files_processed"]
    count_corpus(spark, corpus_lines(spark, tables_dir, kept_only=True, dedup=False), files, store_dir)
    apply_revisions(spark, read_table(spark, tables_dir, "file_revisions"), store_dir, next_run(spark, store_dir))
    return tables_as_rows(read_store_tables(spark, store_dir))


REVISE_CORPUS_JOB_SQL = REVISED_CTES_SQL + RUN_TABLES_SQL + "SELECT * FROM run_tables"
