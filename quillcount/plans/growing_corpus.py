"""Keep the stored tables current as the corpus folder grows, one run per month of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.functions.text import is_hidden_path
from quillcount.operators.corpus import keyed_items
from quillcount.plans.corpus_tables import CORPUS_CTES_SQL, corpus_phrases
from quillcount.session import new_work_dir
from quillcount.sources.changes import PHRASE_SIZE, WORD_COUNT, append_changes, next_run, read_table as read_store
from quillcount.sources.corpus import read_table

RUN_SCHEMA = (
    "month date, files_processed bigint, processed_lines bigint, word_count bigint, new_words bigint, new_phrases bigint"
)


def utc_month(time_col: str) -> F.Column:
    """First day of a timestamp's UTC calendar month, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / 86400).cast("int")), "month")


def add_to_tables(spark: SparkSession, phrases: DataFrame, store_dir: str) -> tuple[int, int, int, int]:
    """Add the phrases of new files to the tables of a store.

    Word counts add to those stored. Returns the lines and tokens added and
    how many words and phrases are new to the tables. Phrases, words and
    counts are committed together, in one write that grows with the new files
    and not with the tables.
    """
    held = read_store(spark, store_dir, PHRASE_SIZE).select(
        F.lit("phrase").alias("kind"), F.col("phrase").alias("key"), F.lit(0).cast("bigint").alias("before")
    ).unionByName(
        read_store(spark, store_dir, WORD_COUNT).select(
            F.lit("word").alias("kind"), F.col("word").alias("key"), F.coalesce("count", F.lit(0)).alias("before")
        )
    )
    rows = keyed_items(phrases).join(held, ["kind", "key"], "left").persist()
    try:
        is_word, is_new = F.col("kind") == "word", F.col("before").isNull()
        added = rows.agg(
            F.coalesce(F.sum(F.when(~is_word, F.col("count"))), F.lit(0)),
            F.coalesce(F.sum(F.when(is_word, F.col("count"))), F.lit(0)),
            F.count_if(is_word & is_new),
            F.count_if(~is_word & is_new),
        ).collect()[0]
        totals = rows.select("kind", "key", (F.col("count") + F.coalesce("before", F.lit(0))).alias("value"))
        append_changes(store_dir, totals, next_run(spark, store_dir))
    finally:
        rows.unpersist()
    return tuple(added)


def run_by_month(spark: SparkSession, listing: DataFrame, phrases: DataFrame, work_dir: str) -> DataFrame:
    """One run per month of ``listing(file_path, modified_at)``, oldest first, into ``work_dir/tables``.

    ``phrases(file_path, phrase)`` are sorted into months once, so each run
    reads its own month's text only.
    """
    files = listing.where(~is_hidden_path(F.col("file_path"))).select("file_path", utc_month("modified_at").alias("month"))
    staged = f"{work_dir}/phrases"
    phrases.join(files, "file_path").select("phrase", "month").write.partitionBy("month").parquet(staged)
    by_month = spark.read.schema("phrase string, month date").parquet(staged)
    months = files.groupBy("month").agg(F.count(F.lit(1)).alias("files")).orderBy("month").collect()
    runs = [
        (m.month, m.files, *add_to_tables(spark, by_month.where(F.col("month") == F.lit(m.month)).select("phrase"), f"{work_dir}/tables"))
        for m in months
    ]
    return spark.createDataFrame(runs, RUN_SCHEMA)


def incremental_corpus_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of file changes: the files and lines of its run and what they added to the tables."""
    return run_by_month(
        spark,
        read_table(spark, tables_dir, "corpus_files"),
        corpus_phrases(spark, tables_dir, keys=["file_path"]),
        new_work_dir(spark, "growing-corpus"),
    )


# ---------------------------------------------------------------- DuckDB statement of the same result

INCREMENTAL_CORPUS_RUNS_SQL = CORPUS_CTES_SQL + """
, months AS (
  SELECT file_path, date_trunc('month', timezone('UTC', modified_at))::DATE AS month FROM corpus_files
  WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')
),
per_file AS (SELECT file_path, count(*) AS lines, sum(len(toks)) AS words FROM phrase_tokens GROUP BY file_path),
first_words AS (SELECT min(month) AS month FROM words JOIN months USING (file_path) GROUP BY word),
first_phrases AS (SELECT min(month) AS month FROM phrases JOIN months USING (file_path) GROUP BY phrase)
SELECT month, count(*)::BIGINT AS files_processed, coalesce(sum(lines), 0)::BIGINT AS processed_lines,
       coalesce(sum(words), 0)::BIGINT AS word_count,
       (SELECT count(*) FROM first_words w WHERE w.month = m.month)::BIGINT AS new_words,
       (SELECT count(*) FROM first_phrases p WHERE p.month = m.month)::BIGINT AS new_phrases
FROM months m LEFT JOIN per_file USING (file_path) GROUP BY month
"""
