"""Neighbouring words and collection keywords: literal rows, and DuckDB statements of the results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quillcount.operators import corpus as ops
from quillcount.plans import word_statistics as ws
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    ("word_collocations", ws.word_collocations, ws.WORD_COLLOCATIONS_SQL),
    ("collection_keywords", ws.collection_keywords, ws.COLLECTION_KEYWORDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_duckdb(spark, odd_dir, small_dir, which, name, fn, sql):
    tables_dir = odd_dir if which == "odd" else small_dir
    # The engines' logarithms may differ in the last digit.
    rows = fn(spark, tables_dir).withColumn("score", F.round("score", 6))
    assert_same_rows(rows, duck_connect(tables_dir), f"SELECT * REPLACE (round(score, 6) AS score) FROM ({sql})", f"{name}@{which}")


def test_neighbours_are_parted_by_lines_only(spark):
    phrases = spark.createDataFrame([("No, no... NO",), ("to  be",), ("alone",), ("",), ("...",), ("to go",)], "phrase string")
    got = {(r.first_word, r.second_word): (r["count"], r.score) for r in ws.neighbour_pairs(phrases).collect()}
    assert got == {("no", "no"): (2, 1.0), ("to", "be"): (1, 2 / 3), ("to", "go"): (1, 2 / 3)}


def test_keywords_of_two_groups_and_of_one(spark):
    counts = spark.createDataFrame([("a", "king", 3), ("a", "the", 5), ("b", "the", 8)], "folder string, word string, count bigint")
    rows = [tuple(r) for r in ws.keywords(counts, "folder", 5).orderBy("folder").collect()]
    # 'king' occurs in one group alone; 'the' has the larger share in the other.
    assert [r[:5] for r in rows] == [("a", 1, "king", 3, 0), ("b", 1, "the", 8, 5)]
    assert rows[0][5] == pytest.approx(2 * 3 * math.log(3 / (8 * 3 / 16)))
    assert rows[1][5] == pytest.approx(2 * (8 * math.log(8 / 6.5) + 5 * math.log(5 / 6.5)))
    assert ws.keywords(counts.where("folder = 'a'"), "folder", 5).count() == 0


def test_counts_of_words_in_verse(spark):
    phrases = spark.createDataFrame([("Now, fair Hippolyta",), ("now, fair",), ("Now",)], "phrase string")
    assert {r.word: r["count"] for r in ops.word_counts(ops.words(phrases)).collect()} == {"now": 3, "fair": 2, "hippolyta": 1}
