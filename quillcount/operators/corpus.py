"""Core corpus transforms shared by batch and streaming jobs.

Each function maps a DataFrame to a DataFrame and uses only built-in Spark
functions, so the same code runs on a static table, on a streaming
DataFrame and inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcount.functions.text import (
    is_kept_line,
    to_word,
    tokens,
    trim_phrase,
    utf16_length,
)


def filter_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Drop empty lines and markup lines starting with '<', tested before trimming."""
    return lines.where(is_kept_line(F.col(line_col)))


def trim_lines(lines: DataFrame, line_col: str = "line", keys: list[str] | None = None) -> DataFrame:
    """Kept lines as phrases: the line without leading/trailing chars up to U+0020."""
    cols = list(keys) if keys is not None else [c for c in lines.columns if c != line_col]
    return filter_lines(lines, line_col).select(*cols, trim_phrase(F.col(line_col)).alias("phrase"))


def tokenize(phrases: DataFrame, keys: list[str], keep_empty: bool = True) -> DataFrame:
    """One row per token with its 1-based position ``pos`` in the phrase; case kept."""
    return phrases.select(
        *keys, F.posexplode(tokens(F.col("phrase"), keep_empty)).alias("pos", "token")
    ).select(*keys, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def normalize_words(token_rows: DataFrame) -> DataFrame:
    """Lower-case tokens into words; empty tokens give empty words."""
    cols = [c for c in token_rows.columns if c != "token"]
    return token_rows.select(*cols, to_word(F.col("token")).alias("word"))


def words(phrases: DataFrame, keys: list[str] | None = None, keep_empty: bool = True) -> DataFrame:
    """One row per word occurrence, keeping ``keys`` columns.

    Tokens are lower-cased one by one rather than the phrase at once:
    Unicode lower-casing is context-sensitive (a capital sigma ending a
    word becomes a final sigma), so only per-token casing gives the same
    word wherever the token stands.
    """
    keys = list(keys or [])
    exploded = phrases.select(*keys, F.explode(tokens(F.col("phrase"), keep_empty)).alias("token"))
    return exploded.select(*keys, to_word(F.col("token")).alias("word"))


def phrase_sizes(phrases: DataFrame) -> DataFrame:
    """Distinct phrases (exact strings) with their UTF-16 length.

    Deduplicate first, then measure, so the length is computed once per
    distinct phrase.
    """
    return phrases.select("phrase").distinct().select("phrase", utf16_length(F.col("phrase")).alias("size"))


def word_counts(word_rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and per ``keys``), as 64-bit counts.

    A hash aggregate with partial aggregation on the map side: hot words
    are combined inside each task before the shuffle.
    """
    keys = list(keys or [])
    return word_rows.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def word_sizes(word_counts_df: DataFrame) -> DataFrame:
    """Distinct words with their UTF-16 length, derived from the word counts."""
    return word_counts_df.select("word", utf16_length(F.col("word")).alias("size"))


def line_totals(phrases: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Kept lines and tokens (empty ones included), optionally per ``keys``."""
    keys = list(keys or [])
    n_tokens = F.size(tokens(F.col("phrase")))
    return phrases.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("processed_lines"),
        F.coalesce(F.sum(n_tokens), F.lit(0)).cast("bigint").alias("word_count"),
    )


def keyed_items(phrases: DataFrame, keys: list[str] | None = None, known: str | None = None) -> DataFrame:
    """``(kind, key, count)``, optionally per ``keys``: every distinct phrase with its line count and every word with its count.

    Each phrase and its tokens go through one ``posexplode`` of
    ``[phrase, token1, token2, ...]``: position 0 is the phrase, the rest are
    tokens. One ``groupBy(kind, key)`` then builds the phrase table and the
    word counts in a single shuffle, and the phrase is never copied onto
    its token rows. Phrases for which the column ``known`` is true are counted
    together under a null key, so that their text is not moved.
    """
    keys = list(keys or [])
    phrase = F.when(F.col(known), None).otherwise(F.col("phrase")) if known else F.col("phrase")
    exploded = phrases.select(
        *keys, F.posexplode(F.concat(F.array(phrase), tokens(F.col("phrase")))).alias("pos", "item")
    )
    is_phrase = F.col("pos") == 0
    return exploded.select(
        *keys,
        F.when(is_phrase, F.lit("phrase")).otherwise(F.lit("word")).alias("kind"),
        F.when(is_phrase, F.col("item")).otherwise(to_word(F.col("item"))).alias("key"),
    ).groupBy(*keys, "kind", "key").agg(F.count(F.lit(1)).alias("count"))


def _list_entry(name: str, value: F.Column) -> F.Column:
    return F.struct(F.lit(name).alias("list"), F.col("key").alias("item"), value.alias("value"))


def list_rows(items: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(list, item, value)`` candidates of the three top lists from keyed items, optionally per ``keys``.

    A phrase is a candidate for the longest phrases (value: size); a word for
    the longest words (size) and the commonest words (count).
    """
    size = utf16_length(F.col("key")).cast("bigint")
    entry = _list_entry
    candidates = F.when(F.col("kind") == "phrase", F.array(entry("longest_phrases", size))).otherwise(
        F.array(entry("longest_words", size), entry("common_words", F.col("count").cast("bigint")))
    )
    keys = list(keys or [])
    return items.select(*keys, F.explode(candidates).alias("c")).select(*keys, "c.list", "c.item", "c.value")
