"""Stored-table queries, the versioned store and job-request validation."""

from __future__ import annotations

import pytest
from quillcount.operators.stores import merge_counts
from quillcount.session import new_work_dir
from quillcount.sources.store import WORD_COUNT_SCHEMA, current_version, scan_table, upsert_table


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, WORD_COUNT_SCHEMA)


def _as_dict(df):
    return {r.word: r["count"] for r in df.collect()}


def test_upsert_replaces_keys_and_is_idempotent(spark):
    path = new_work_dir(spark, "store-test") + "/t"
    assert scan_table(spark, path, WORD_COUNT_SCHEMA).count() == 0
    upsert_table(spark, path, _counts(spark, [("to", 10), ("old", 4)]), "word", WORD_COUNT_SCHEMA)
    new = _counts(spark, [("to", 2), ("new", 1)])
    upsert_table(spark, path, new, "word", WORD_COUNT_SCHEMA)
    assert _as_dict(scan_table(spark, path, WORD_COUNT_SCHEMA)) == {"to": 2, "new": 1, "old": 4}
    upsert_table(spark, path, new, "word", WORD_COUNT_SCHEMA)
    assert _as_dict(scan_table(spark, path, WORD_COUNT_SCHEMA)) == {"to": 2, "new": 1, "old": 4}
    assert current_version(spark, path) == 3


def test_merge_then_upsert(spark):
    stored = _counts(spark, [("to", 10), ("old", 4), ("lost", None)])
    new = _counts(spark, [("to", 2), ("new", 1), ("lost", 3)])
    merged = merge_counts(new, stored)
    assert _as_dict(merged) == {"to": 12, "new": 1, "lost": 3}
    assert _as_dict(merge_counts(new, None)) == {"to": 2, "new": 1, "lost": 3}
    path = new_work_dir(spark, "store-test") + "/t"
    upsert_table(spark, path, merged, "word", WORD_COUNT_SCHEMA, base=stored)
    assert _as_dict(scan_table(spark, path, WORD_COUNT_SCHEMA)) == {"to": 12, "new": 1, "old": 4, "lost": 3}


def test_catalog_table_or_empty_history(spark):
    from quillcount.sources.store import scan_catalog_table

    assert scan_catalog_table(spark, "no_such_word_counts", WORD_COUNT_SCHEMA).count() == 0
    _counts(spark, [("to", 2)]).createOrReplaceTempView("some_word_counts")
    assert _as_dict(scan_catalog_table(spark, "some_word_counts", WORD_COUNT_SCHEMA)) == {"to": 2}
