"""Approximate corpus statistics computed in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.functions.text import utf16_length
from quillcount.operators import corpus as ops
from quillcount.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from quillcount.plans.corpus_tables import corpus_phrases

PHRASE_LENGTH_PROBABILITIES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size (empty word included) from a HyperLogLog++ sketch, ~1% error.

    The sketch ignores repeats, so repeated lines need not be removed first.
    """
    return approx_distinct(ops.words(corpus_phrases(spark, tables_dir, dedup=False)), "word")


def approx_top_common_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 20 heavy hitters whose estimates overcount by at most 0.1% of all tokens."""
    return heavy_hitters(ops.words(corpus_phrases(spark, tables_dir)), k=20)


def approx_phrase_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of phrase length over kept lines, rank error at most 0.01% of lines."""
    sizes = corpus_phrases(spark, tables_dir).select(utf16_length(F.col("phrase")).alias("size"))
    return approx_quantiles(sizes, "size", PHRASE_LENGTH_PROBABILITIES, accuracy=10_000).select(
        F.col("p").cast("double").alias("p"), F.col("size").cast("int").alias("size")
    )
