"""Corpus queries against independent DuckDB statements of their results."""

from __future__ import annotations

import pytest

from quillcount.plans import corpus_tables as q
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    ("scan_lines", q.scan_lines, q.SCAN_LINES_SQL),
    ("count_files", q.count_files, q.COUNT_FILES_SQL),
    ("filter_lines", q.filter_lines, q.FILTER_LINES_SQL),
    ("trim_lines", q.trim_lines, q.TRIM_LINES_SQL),
    ("tokenize", q.tokenize, q.TOKENIZE_SQL),
    ("normalize_words", q.normalize_words, q.NORMALIZE_WORDS_SQL),
    ("phrase_sizes", q.phrase_sizes, q.PHRASE_SIZES_SQL),
    ("word_sizes", q.word_sizes, q.WORD_SIZES_SQL),
    ("word_counts", q.word_counts, q.WORD_COUNTS_SQL),
    ("word_counts_without_empty", q.word_counts_without_empty, q.WORD_COUNTS_WITHOUT_EMPTY_SQL),
    ("corpus_stats", q.corpus_stats, q.CORPUS_STATS_SQL),
    ("top_longest_phrases", q.top_longest_phrases, q.TOP_LONGEST_PHRASES_SQL),
    ("top_longest_words", q.top_longest_words, q.TOP_LONGEST_WORDS_SQL),
    ("top_common_words", q.top_common_words, q.TOP_COMMON_WORDS_SQL),
    ("top_lists_report", q.top_lists_report, q.TOP_LISTS_REPORT_SQL),
    ("corpus_top_k", q.corpus_top_k, q.CORPUS_TOP_K_SQL),
    ("word_counts_per_file", q.word_counts_per_file, q.WORD_COUNTS_PER_FILE_SQL),
    ("file_stats", q.file_stats, q.FILE_STATS_SQL),
    ("top_common_words_per_collection", q.top_common_words_per_collection, q.TOP_COMMON_WORDS_PER_COLLECTION_SQL),
    ("longest_phrase_per_file", q.longest_phrase_per_file, q.LONGEST_PHRASE_PER_FILE_SQL),
    ("repeated_phrases", q.repeated_phrases, q.REPEATED_PHRASES_SQL),
    ("word_length_histogram", q.word_length_histogram, q.WORD_LENGTH_HISTOGRAM_SQL),
    ("phrase_length_histogram", q.phrase_length_histogram, q.PHRASE_LENGTH_HISTOGRAM_SQL),
    ("hapax_words", q.hapax_words, q.HAPAX_WORDS_SQL),
    ("word_dictionary", q.word_dictionary, q.WORD_DICTIONARY_SQL),
    ("markup_line_inventory", q.markup_line_inventory, q.MARKUP_LINE_INVENTORY_SQL),
    ("empty_token_phrases", q.empty_token_phrases, q.EMPTY_TOKEN_PHRASES_SQL),
    ("collection_stats", q.collection_stats, q.COLLECTION_STATS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_duckdb(spark, odd_dir, small_dir, which, name, fn, sql):
    tables_dir = odd_dir if which == "odd" else small_dir
    con = duck_connect(tables_dir)
    assert_same_rows(fn(spark, tables_dir), con, sql, f"{name}@{which}")


def test_word_counts_sum_to_stats(spark, odd_dir):
    total = q.word_counts(spark, odd_dir).agg({"count": "sum"}).collect()[0][0]
    stats = q.corpus_stats(spark, odd_dir).collect()[0]
    assert total == stats.word_count


def test_per_file_counts_add_up(spark, odd_dir):
    from pyspark.sql import functions as F

    per_file = q.word_counts_per_file(spark, odd_dir).groupBy("word").agg(F.sum("count").alias("count"))
    whole = q.word_counts(spark, odd_dir)
    assert per_file.exceptAll(whole).count() == 0
    assert whole.exceptAll(per_file).count() == 0
