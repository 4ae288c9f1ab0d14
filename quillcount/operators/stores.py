"""Operators between corpus results and stored keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcount.functions.text import delimiter_class, to_word, trim_phrase, utf16_length


def merge_counts(new_counts: DataFrame, stored_counts: DataFrame | None) -> DataFrame:
    """Add stored counts to new counts, for the words seen now.

    A left outer equi-join on the word; a word the store lacks, or holds with
    a NULL count, adds 0, so the result is never NULL. Stored words absent
    from the new counts are not returned. With no stored table the new
    counts pass through.
    """
    if stored_counts is None:
        return new_counts.select("word", "count")
    stored = stored_counts.select("word", F.col("count").alias("stored_count"))
    joined = new_counts.join(stored, "word", "left")
    return joined.select("word", (F.col("count") + F.coalesce("stored_count", F.lit(0))).cast("bigint").alias("count"))


def _problems(*checks) -> F.Column:
    listed = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(listed, lambda p: p.isNotNull())


def word_rule_checks(word: F.Column):
    return [
        ("not lower-case", word != to_word(word)),
        ("contains delimiter", word.rlike(delimiter_class())),
    ]


def validate_word_counts(store: DataFrame, table_name: str) -> DataFrame:
    word = F.col("word")
    checks = [("null count", F.col("count").isNull()), ("negative count", F.col("count") < 0)] + word_rule_checks(word)
    return _explode_problems(store, table_name, word, checks)


def validate_word_sizes(store: DataFrame, table_name: str) -> DataFrame:
    word = F.col("word")
    checks = [("size mismatch", F.col("size") != utf16_length(word))] + word_rule_checks(word)
    return _explode_problems(store, table_name, word, checks)


def validate_phrase_sizes(store: DataFrame, table_name: str) -> DataFrame:
    phrase = F.col("phrase")
    checks = [("size mismatch", F.col("size") != utf16_length(phrase)), ("untrimmed", phrase != trim_phrase(phrase))]
    return _explode_problems(store, table_name, phrase, checks)


def _explode_problems(store: DataFrame, table_name: str, key: F.Column, checks) -> DataFrame:
    return store.select(
        F.lit(table_name).alias("table_name"), key.alias("key"), F.explode(_problems(*checks)).alias("problem")
    )


def keys_in_one_only(left: DataFrame, left_name: str, right: DataFrame, right_name: str, key: str) -> DataFrame:
    """Keys present in exactly one of two tables, with that table's name."""
    a = left.select(F.col(key).alias("k"), F.lit(True).alias("in_left")).distinct()
    b = right.select(F.col(key).alias("k"), F.lit(True).alias("in_right")).distinct()
    both = a.join(b, "k", "full_outer")
    return both.where(F.col("in_left").isNull() | F.col("in_right").isNull()).select(
        F.col("k").alias(key), F.when(F.col("in_left").isNull(), F.lit(right_name)).otherwise(F.lit(left_name)).alias("present_in")
    )
