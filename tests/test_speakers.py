"""Speaker attribution: DuckDB statements and the bucketed running maximum."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quillcount.operators.running import max_before
from quillcount.operators.speeches import speaker_lines
from quillcount.plans import speakers as sp
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    ("speaker_line_counts", sp.speaker_line_counts, sp.SPEAKER_LINE_COUNTS_SQL),
    ("speaker_word_counts", sp.speaker_word_counts, sp.SPEAKER_WORD_COUNTS_SQL),
    ("speaker_top_words", sp.speaker_top_words, sp.SPEAKER_TOP_WORDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_duckdb(spark, odd_dir, small_dir, which, name, fn, sql):
    tables_dir = odd_dir if which == "odd" else small_dir
    assert_same_rows(fn(spark, tables_dir), duck_connect(tables_dir), sql, f"{name}@{which}")


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for f in ("a", "b", "c"):
        n = 0
        for _ in range(400):
            n += rng.choice([1, 1, 2, 5, 30])
            ev = n if rng.random() < 0.1 else None
            rows.append((f, n, ev))
    df = spark.createDataFrame(rows, "g string, n bigint, v bigint").withColumn(
        "ev", F.when(F.col("v").isNotNull(), F.struct(F.col("n").alias("n"), F.col("v").alias("v")))
    )
    got = {(r.g, r.n): (r.latest.v if r.latest else None) for r in max_before(df, ["g"], "n", "ev", "latest", width=4).collect()}
    want = {}
    for f in ("a", "b", "c"):
        last = None
        for g, n, ev in sorted(r for r in rows if r[0] == f):
            want[(g, n)] = last
            if ev is not None:
                last = ev
    assert got == want


def test_speech_rules(spark):
    # Made-up play lines for the test.
    lines = [
        (1, "<ANNE>\t<3%>"),
        (2, "\tGood morrow"),
        (3, "\t<Exit.>"),
        (4, ""),
        (5, "</ANNE>"),
        (6, "Nobody speaks this"),
        (7, "<BEN>\t<10%>"),
        (8, "Hello there"),
        (9, "<CAL>\t<1%>"),
        (10, "switch"),
        (11, "<NOT A SPEECH>"),
        (12, "still cal"),
        (13, "</BEN>"),
        (14, "after"),
    ]
    df = spark.createDataFrame([("p.txt", n, t) for n, t in lines], "file_path string, line_no bigint, line string")
    rows = speaker_lines(df, width=4).collect()
    assert sorted((r.line_no, r.speaker) for r in rows if r.opening) == [(1, "ANNE"), (7, "BEN"), (9, "CAL")]
    assert sorted((r.line_no, r.speaker) for r in rows if not r.opening) == [
        (2, "ANNE"),
        (8, "BEN"),
        (10, "CAL"),
        (12, "CAL"),
    ]
