"""Document-shaped tables against DuckDB statements, and line splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quillcount.functions.text import split_text_lines
from quillcount.plans import documents as dq
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    ("documents_top_common_words", dq.documents_top_common_words, dq.DOCUMENTS_TOP_COMMON_WORDS_SQL),
    ("documents_corpus_stats", dq.documents_corpus_stats, dq.DOCUMENTS_CORPUS_STATS_SQL),
    ("pages_markup_lines", dq.pages_markup_lines, dq.PAGES_MARKUP_LINES_SQL),
    ("conversations_word_counts_by_role", dq.conversations_word_counts_by_role, dq.CONVERSATIONS_WORD_COUNTS_BY_ROLE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_duckdb(spark, odd_dir, small_dir, which, name, fn, sql):
    tables_dir = odd_dir if which == "odd" else small_dir
    assert_same_rows(fn(spark, tables_dir), duck_connect(tables_dir), sql, f"{name}@{which}")


@pytest.mark.parametrize(
    "text,lines",
    [
        ("a\r\nb\rc\nd", ["a", "b", "c", "d"]),
        ("a\n", ["a"]),
        ("a\r\n", ["a"]),
        ("a\n\n", ["a", ""]),
        ("\n", [""]),
        ("", []),
        (None, None),
        ("a\r\r\n", ["a", ""]),
    ],
)
def test_split_text_lines(spark, text, lines):
    got = spark.createDataFrame([(text,)], "t string").select(split_text_lines(F.col("t")).alias("x")).collect()[0].x
    assert got == lines
