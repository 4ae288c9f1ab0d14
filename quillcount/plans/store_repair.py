"""Mend the stored tables after a faulty merge left unknown counts, wrong sizes and impossible keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.functions.text import trim_phrase, utf16_length
from quillcount.operators.stores import word_rule_checks
from quillcount.plans.corpus_tables import CORPUS_CTES_SQL, corpus_word_counts, duckdb_lower, duckdb_utf16_length
from quillcount.plans.store_tables import DUCKDB_DELIMITER_CLASS, stored_phrase_sizes, stored_word_counts, stored_word_sizes
from quillcount.session import new_work_dir, run_concurrently
from quillcount.sources.store import PHRASE_SIZE_SCHEMA, WORD_COUNT_SCHEMA, WORD_SIZE_SCHEMA, write_table

WORD_COUNTS, WORD_SIZES, PHRASE_SIZES = "word_count_store", "word_size_store", "phrase_size_store"
TABLES = {
    WORD_COUNTS: ("word", "count", WORD_COUNT_SCHEMA),
    WORD_SIZES: ("word", "size", WORD_SIZE_SCHEMA),
    PHRASE_SIZES: ("phrase", "size", PHRASE_SIZE_SCHEMA),
}


def repair_words(counts: DataFrame, sizes: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``(table_name, key, value, status)`` for both word tables.

    ``occurrences`` has the words of the corpus with their counts. Words that
    no run can have produced are ``quarantined`` as they are. Otherwise an
    unknown or negative count becomes the word's occurrences (``mended``) or
    stays ``unknown``, a wrong size is ``mended``, and a word that one table
    lacks is ``added`` there, its count only if the corpus has the word.
    """
    word, right_size = F.col("word"), utf16_length(F.col("word")).cast("bigint")
    bad = reduce(or_, [broken for _, broken in word_rule_checks(word)])
    held = counts.select("word", "count", F.lit(True).alias("counted")).join(
        sizes.select("word", "size", F.lit(True).alias("sized")), "word", "full_outer"
    )
    rows = held.join(occurrences.select("word", F.col("count").alias("found")), "word", "left")
    known, found = F.coalesce(F.col("count") >= 0, F.lit(False)), F.col("found").isNotNull()
    count_status = (
        F.when(F.col("counted") & bad, "quarantined").when(F.col("counted") & known, "kept")
        .when(F.col("counted"), F.when(found, "mended").otherwise("unknown"))
        .when(~bad & found, "added")
    )
    size_status = (
        F.when(F.col("sized") & bad, "quarantined").when(F.col("sized") & F.col("size").eqNullSafe(right_size), "kept")
        .when(F.col("sized"), "mended")
        .when(~bad, "added")
    )
    found_rows = F.array(
        F.struct(F.lit(WORD_COUNTS).alias("table_name"), F.when(bad | known, F.col("count")).otherwise(F.col("found")).alias("value"), count_status.alias("status")),
        F.struct(F.lit(WORD_SIZES).alias("table_name"), F.when(bad, F.col("size").cast("bigint")).otherwise(right_size).alias("value"), size_status.alias("status")),
    )
    return (
        rows.select(F.col("word").alias("key"), F.explode(found_rows).alias("row"))
        .where("row.status is not null").select("row.table_name", "key", "row.value", "row.status")
    )


def repair_phrases(sizes: DataFrame) -> DataFrame:
    """``(table_name, key, value, status)`` for the phrases: untrimmed ones go apart, wrong sizes are mended."""
    phrase, right_size = F.col("phrase"), utf16_length(F.col("phrase")).cast("bigint")
    untrimmed = phrase != trim_phrase(phrase)
    return sizes.select(
        F.lit(PHRASE_SIZES).alias("table_name"),
        phrase.alias("key"),
        F.when(untrimmed, F.col("size").cast("bigint")).otherwise(right_size).alias("value"),
        F.when(untrimmed, "quarantined").when(F.col("size").eqNullSafe(right_size), "kept").otherwise("mended").alias("status"),
    )


def write_repaired(spark: SparkSession, repaired: DataFrame, store_dir: str) -> DataFrame:
    """Write the mended tables, and the quarantined rows apart from them; returns all rows as written."""
    report_path = f"{store_dir}/report"
    # One write settles every row; the tables are cut from it.
    repaired.write.partitionBy("status").parquet(report_path)
    report = spark.read.schema("table_name string, key string, value bigint, status string").parquet(report_path)

    def writer(name: str):
        key, value, schema = TABLES[name]
        rows = report.where((F.col("table_name") == name) & (F.col("status") != "quarantined"))
        return lambda: write_table(spark, f"{store_dir}/{name}", rows.select(F.col("key").alias(key), F.col("value").alias(value)), schema)

    quarantined = report.where("status = 'quarantined'").drop("status")
    run_concurrently([*map(writer, TABLES), lambda: quarantined.write.parquet(f"{store_dir}/quarantined")])
    return report


def store_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the three stored tables after the repair, and what was done to it."""
    words = repair_words(
        stored_word_counts(spark, tables_dir), stored_word_sizes(spark, tables_dir), corpus_word_counts(spark, tables_dir)
    )
    repaired = words.unionByName(repair_phrases(stored_phrase_sizes(spark, tables_dir)))
    return write_repaired(spark, repaired, new_work_dir(spark, "store-repair"))


# ---------------------------------------------------------------- DuckDB statement of the same result

_BAD_WORD_SQL = f"(word <> {duckdb_lower('word')} OR regexp_matches(word, '{DUCKDB_DELIMITER_CLASS}'))"

STORE_REPAIR_JOB_SQL = CORPUS_CTES_SQL + f"""
SELECT 'word_count_store' AS table_name, s.word AS key,
       CASE WHEN s.bad OR s.count >= 0 THEN s.count ELSE w.count END AS value,
       CASE WHEN s.bad THEN 'quarantined' WHEN s.count >= 0 THEN 'kept' WHEN w.word IS NULL THEN 'unknown' ELSE 'mended' END AS status
FROM (SELECT *, {_BAD_WORD_SQL} AS bad FROM word_count_store) s LEFT JOIN word_counts w USING (word)
UNION ALL
SELECT 'word_count_store', w.word, w.count, 'added'
FROM word_counts w SEMI JOIN (SELECT word FROM word_size_store WHERE NOT {_BAD_WORD_SQL}) s USING (word)
WHERE w.word NOT IN (SELECT word FROM word_count_store)
UNION ALL
SELECT 'word_size_store', word, CASE WHEN bad THEN size ELSE right_size END,
       CASE WHEN bad THEN 'quarantined' WHEN size = right_size THEN 'kept' ELSE 'mended' END
FROM (SELECT *, {_BAD_WORD_SQL} AS bad, {duckdb_utf16_length('word')} AS right_size FROM word_size_store)
UNION ALL
SELECT 'word_size_store', word, {duckdb_utf16_length('word')}, 'added' FROM word_count_store
WHERE NOT {_BAD_WORD_SQL} AND word NOT IN (SELECT word FROM word_size_store)
UNION ALL
SELECT 'phrase_size_store', phrase, CASE WHEN bad THEN size ELSE right_size END,
       CASE WHEN bad THEN 'quarantined' WHEN size = right_size THEN 'kept' ELSE 'mended' END
FROM (SELECT *, regexp_matches(phrase, '^[\\x00-\\x20]|[\\x00-\\x20]$') AS bad, {duckdb_utf16_length('phrase')} AS right_size
      FROM phrase_size_store)
"""
