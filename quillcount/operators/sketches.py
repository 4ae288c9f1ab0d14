"""Bounded-memory estimates: vocabulary size, heavy hitters and length quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_HITTER_COUNTERS = 10_000


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values (``rsd`` = relative std. error)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(f"distinct_{col}s"))


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(p, value)`` rows from Spark's quantile sketch; rank error is at most n / ``accuracy``."""
    summary = df.agg(F.percentile_approx(col, list(probabilities), accuracy).alias("qs"))
    return summary.select(
        F.posexplode("qs").alias("i", col)
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"), F.col(col))


def heavy_hitters(words: DataFrame, k: int = 20, capacity: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Up to ``k`` words with estimated counts, from Spark's mergeable frequent-items sketch.

    The sketch tracks at least ``capacity`` words. Its estimates never
    undercount, and overcount by at most about 3.5 / ``capacity`` of all words.
    """
    tracked = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(capacity)})").alias("top"))
    return tracked.select(F.explode("top").alias("hit")).select(
        F.col("hit.item").alias("word"), F.col("hit.count").cast("bigint").alias("est_count")
    )
