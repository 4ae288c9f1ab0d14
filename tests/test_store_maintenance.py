"""Repairing stored tables, monthly runs over a growing folder, and the log of requested runs."""

from __future__ import annotations

import datetime

import pytest

from quillcount.plans import store_repair, stream_queries
from quillcount.session import new_work_dir
from quillcount.sources.store import PHRASE_SIZE_SCHEMA, WORD_COUNT_SCHEMA, WORD_SIZE_SCHEMA, scan_table
from tests.conftest import  rows_of_spark


def test_repair_settles_every_stored_row(spark):
    counts = spark.createDataFrame([("to", 3), ("be", None), ("gone", None), ("or", -1), ("Not", None), ("a.b", 2), ("lone", 1)], WORD_COUNT_SCHEMA)
    sizes = spark.createDataFrame([("to", 2), ("be", 7), ("gone", 4), ("or", 2), ("sleep", 5), ("lost", 4)], WORD_SIZE_SCHEMA)
    phrases = spark.createDataFrame([("To be", 5), ("or not", 1), (" to", 9)], PHRASE_SIZE_SCHEMA)
    corpus = spark.createDataFrame([("be", 4), ("or", 2), ("sleep", 6), ("new", 1)], WORD_COUNT_SCHEMA)
    work = new_work_dir(spark, "repair")
    repaired = store_repair.repair_words(counts, sizes, corpus).unionByName(store_repair.repair_phrases(phrases))
    got = {(r.table_name[:-6], r.key): (r.value, r.status) for r in store_repair.write_repaired(spark, repaired, work).collect()}
    assert got == {
        ("word_count", "to"): (3, "kept"), ("word_count", "be"): (4, "mended"), ("word_count", "gone"): (None, "unknown"),
        ("word_count", "or"): (2, "mended"), ("word_count", "Not"): (None, "quarantined"), ("word_count", "a.b"): (2, "quarantined"),
        ("word_count", "lone"): (1, "kept"), ("word_count", "sleep"): (6, "added"),
        ("word_size", "to"): (2, "kept"), ("word_size", "be"): (2, "mended"), ("word_size", "gone"): (4, "kept"),
        ("word_size", "or"): (2, "kept"), ("word_size", "sleep"): (5, "kept"), ("word_size", "lost"): (4, "kept"),
        ("word_size", "lone"): (4, "added"),
        ("phrase_size", "To be"): (5, "kept"), ("phrase_size", "or not"): (6, "mended"), ("phrase_size", " to"): (9, "quarantined"),
    }
    # Repairing the written tables again changes no value.
    counts, sizes = (scan_table(spark, f"{work}/{n}", s) for n, s in (("word_count_store", WORD_COUNT_SCHEMA), ("word_size_store", WORD_SIZE_SCHEMA)))
    again = store_repair.repair_words(counts, sizes, corpus)
    assert {(r.table_name[:-6], r.key): r.value for r in again.collect()} == {
        k: value for k, (value, status) in got.items() if k[0] != "phrase_size" and status != "quarantined"
    }
    assert spark.read.parquet(f"{work}/quarantined").count() == 3


def test_records_go_to_the_batch_that_took_them(spark):
    records = spark.createDataFrame([("t", 0, o) for o in (0, 4095, 4096, 9000, 20000)] + [("t", 1, 5)], "topic string, partition int, offset long")
    batches = spark.createDataFrame(
        [(1, "t", 0, 0, 4096), (2, "t", 0, 4096, 4096), (3, "t", 0, 4096, 20000), (3, "t", 2, 0, 9)],
        "batch_id long, topic string, partition int, from_offset long, until_offset long",
    )
    got = stream_queries.recorded_batches(records, batches).select("batch_id", "offset")
    assert set(rows_of_spark(got)) == {(1, 0), (1, 4095), (3, 4096), (3, 9000)}
