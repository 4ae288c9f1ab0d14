"""Estimates checked against exact answers within their stated error bounds."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from quillcount.functions.text import utf16_length
from quillcount.operators.sketches import heavy_hitters
from quillcount.plans import estimates as est
from quillcount.plans.corpus_tables import corpus_phrases, word_counts


def test_distinct_words_within_five_percent(spark, small_dir):
    exact = word_counts(spark, small_dir).count()
    got = est.approx_distinct_words(spark, small_dir).collect()[0].distinct_words
    assert abs(got - exact) <= 0.05 * exact


def _check_heavy_hitters(rows, exact, n):
    assert len(rows) <= 20
    for word, est_count in rows:
        true = exact.get(word, 0)
        assert true <= est_count <= true + 0.001 * n
    for word, count in exact.items():
        if count >= 0.05 * n:
            assert word in dict(rows)


def test_heavy_hitters_on_corpus(spark, small_dir):
    exact = {r.word: r["count"] for r in word_counts(spark, small_dir).collect()}
    n = sum(exact.values())
    rows = [(r.word, r.est_count) for r in est.approx_top_common_words(spark, small_dir).collect()]
    _check_heavy_hitters(rows, exact, n)


def test_heavy_hitters_with_tiny_summaries(spark):
    rng = random.Random(3)
    words = [("hot",)] * 3000 + [("warm",)] * 800 + [(f"w{rng.randint(0, 5000)}",) for _ in range(6000)]
    rng.shuffle(words)
    df = spark.createDataFrame(words, "word string").repartition(4)
    exact = {}
    for (w,) in words:
        exact[w] = exact.get(w, 0) + 1
    n = len(words)
    rows = [(r.word, r.est_count) for r in heavy_hitters(df, k=20, capacity=1999).collect()]
    _check_heavy_hitters(rows, exact, n)
    loose = {r.word: r.est_count for r in heavy_hitters(df, k=20, capacity=50).collect()}
    assert "hot" in loose and loose["hot"] >= 3000


def test_phrase_length_quantiles_rank_error(spark, small_dir):
    sizes = sorted(
        r.size for r in corpus_phrases(spark, small_dir).select(utf16_length(F.col("phrase")).alias("size")).collect()
    )
    n = len(sizes)
    for row in est.approx_phrase_length_quantiles(spark, small_dir).collect():
        lo = bisect.bisect_left(sizes, row.size)
        hi = bisect.bisect_right(sizes, row.size)
        target = row.p * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
