"""Streaming queries against DuckDB statements, and the stream job's guarantees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quillcount.plans import stream_queries as sq
from quillcount.session import new_work_dir
from quillcount.streaming import corpus_job as job
from quillcount.streaming.sources import RECORD_SCHEMA, record_file_stream
from tests.conftest import assert_same_rows, duck_connect

CASES = [
    ("stream_source", sq.stream_source, sq.STREAM_SOURCE_SQL),
    ("stream_dedup_records", sq.stream_dedup_records, sq.STREAM_DEDUP_RECORDS_SQL),
    ("record_lines", sq.record_lines, sq.RECORD_LINES_SQL),
    ("stream_corpus_job", sq.stream_corpus_job, sq.STREAM_CORPUS_JOB_SQL),
    ("stream_phrase_sizes", sq.stream_phrase_sizes, sq.STREAM_PHRASE_SIZES_SQL),
    ("stream_word_sizes", sq.stream_word_sizes, sq.STREAM_WORD_SIZES_SQL),
    ("stream_word_counts", sq.stream_word_counts, sq.STREAM_WORD_COUNTS_SQL),
    ("stream_corpus_stats", sq.stream_corpus_stats, sq.STREAM_CORPUS_STATS_SQL),
    ("stream_top_common_words", sq.stream_top_common_words, sq.STREAM_TOP_COMMON_WORDS_SQL),
    ("stream_job_seeded_from_store", sq.stream_job_seeded_from_store, sq.STREAM_JOB_SEEDED_FROM_STORE_SQL),
    ("stream_restart_from_offsets", sq.stream_restart_from_offsets, sq.STREAM_RESTART_FROM_OFFSETS_SQL),
    ("stream_daily_word_counts", sq.stream_daily_word_counts, sq.STREAM_DAILY_WORD_COUNTS_SQL),
    ("corpus_then_topic_job", sq.corpus_then_topic_job, sq.CORPUS_THEN_TOPIC_JOB_SQL),
    ("stream_late_records", sq.stream_late_records, sq.STREAM_LATE_RECORDS_SQL),
    ("stream_backlog_per_partition", sq.stream_backlog_per_partition, sq.STREAM_BACKLOG_PER_PARTITION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, odd_dir, name, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck_connect(odd_dir), sql, f"{name}@odd")


def _records(spark, rows):
    import datetime as dt

    ts = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    data = [(None, v if v is None else v.encode(), t, p, o, ts, 0) for (t, p, o, v) in rows]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def _write_batches(spark, folder, batches, first=0):
    for i, rows in enumerate(batches, start=first):
        _records(spark, rows).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def _counts(spark, store_dir):
    return {r.word: r["count"] for r in job.read_tables(spark, store_dir)[job.WORD_COUNT].collect()}


def test_micro_batches_restart_and_replay(spark):
    work = new_work_dir(spark, "stream-test")
    src = f"{work}/src"
    # Made-up topic records for the test: a repeated delivery, a null value and a new word late on.
    first = [("play-lines", 0, 1, "To be, or not"), ("play-lines", 0, 2, "\tTo be"), ("play-lines", 1, 1, None)]
    second = [("play-lines", 0, 2, "\tTo be"), ("play-lines", 1, 2, "<EXIT>"), ("other", 0, 1, "ignored words")]
    third = [("play-lines", 1, 3, "zebra to")]
    _write_batches(spark, src, [first, second])

    def run():
        records = record_file_stream(spark, f"{src}/*", max_files_per_trigger=1)
        handle = job.start_corpus_stream(
            spark, records, "play-lines", f"{work}/tables", f"{work}/ck", available_now=True
        )
        handle.await_termination()

    run()
    assert _counts(spark, f"{work}/tables") == {"to": 2, "be": 2, "or": 1, "not": 1}
    _write_batches(spark, src, [third], first=2)
    run()
    assert _counts(spark, f"{work}/tables") == {"to": 3, "be": 2, "or": 1, "not": 1, "zebra": 1}
    stats = job.run_stats(spark, f"{work}/tables").collect()[0]
    assert (stats.records, stats.processed_lines, stats.word_count) == (4, 3, 8)


def test_seeded_stream_adds_stored_counts_once(spark):
    work = new_work_dir(spark, "stream-seed")
    src = f"{work}/src"
    _write_batches(spark, src, [[("play-lines", 0, 1, "to be")], [("play-lines", 0, 2, "to new")]])
    stored = spark.createDataFrame([("to", 10), ("old", 4), ("lost", None)], "word string, count bigint")
    records = record_file_stream(spark, f"{src}/*", max_files_per_trigger=1)
    handle = job.start_corpus_stream(
        spark, records, "play-lines", f"{work}/tables", f"{work}/ck", available_now=True,
        stored_tables={job.WORD_COUNT: stored},
    )
    handle.await_termination()
    assert _counts(spark, f"{work}/tables") == {"to": 12, "be": 1, "new": 1, "old": 4, "lost": None}


def test_rejects_bad_arguments(spark):
    records = record_file_stream(spark, "/nonexistent-folder-for-test/*")
    with pytest.raises(ValueError):
        job.start_corpus_stream(spark, records, "", "/x", "/y", available_now=True)
    with pytest.raises(ValueError):
        job.start_corpus_stream(spark, records, "play-lines", "/x", "/y")


def test_micro_batch_top_lists(spark, odd_dir):
    from quillcount.operators.corpus import keyed_items, trim_lines
    from quillcount.plans.corpus_tables import top_lists_from_items

    out = sq.micro_batch_top_lists(spark, sq.topic_stream(spark, odd_dir), new_work_dir(spark, "whole-dump"))
    whole = top_lists_from_items(keyed_items(trim_lines(sq.record_lines(spark, odd_dir).select("line"), keys=[])), 5)
    assert sorted(out.drop("batch_id").collect()) == sorted(whole.collect())


def test_each_micro_batch_reports_its_own_lists(spark):
    from quillcount.operators.corpus import keyed_items, trim_lines
    from quillcount.plans.corpus_tables import top_lists_from_items

    work = new_work_dir(spark, "stream-batch-lists")
    # Made-up topic records for the test: two files, one micro-batch each.
    batches = [
        [("play-lines", 0, 1, "Now, fair Hippolyta"), ("play-lines", 0, 2, "our nuptial hour")],
        [("play-lines", 0, 3, "Draws on apace; four happy days"), ("play-lines", 0, 4, "bring in another moon")],
    ]
    _write_batches(spark, f"{work}/src", batches)
    records = record_file_stream(spark, f"{work}/src/*", max_files_per_trigger=1)
    got = sq.micro_batch_top_lists(spark, records, f"{work}/out").collect()
    assert sorted({r.batch_id for r in got}) == [0, 1]
    for batch_id, rows in enumerate(batches):
        lines = spark.createDataFrame([(v,) for *_, v in rows], "line string")
        want = top_lists_from_items(keyed_items(trim_lines(lines, keys=[])), 5).collect()
        mine = [(r.list, r.rank, r.item, r.value) for r in got if r.batch_id == batch_id]
        assert sorted(mine) == sorted(tuple(r) for r in want)


def test_single_file_glob():
    from quillcount.streaming.sources import as_glob

    assert as_glob("/data/t/topic_records.parquet") == "/data/t/topic_records.parque[t]"
    assert as_glob("/data/t/*.parquet") == "/data/t/*.parquet"


def test_new_run_resumes_from_positions_written_with_the_tables(spark):
    from quillcount.streaming.sources import from_positions

    work = new_work_dir(spark, "stream-positions")
    src = f"{work}/src"
    # Made-up topic records for the test, over two partitions, with a tombstone.
    _write_batches(spark, src, [[("play-lines", 0, 10, "a b"), ("play-lines", 1, 5, "b c")], [("play-lines", 0, 11, None)]])
    records = record_file_stream(spark, f"{src}/*", max_files_per_trigger=1)
    job.start_corpus_stream(spark, records, "play-lines", f"{work}/t1", f"{work}/ck1", available_now=True).await_termination()
    positions = {(r.topic, r.partition): r.next_offset for r in job.stored_positions(spark, f"{work}/t1").collect()}
    assert positions == {("play-lines", 0): 12, ("play-lines", 1): 6}
    _write_batches(spark, src, [[("play-lines", 1, 6, "c d")]], first=2)
    resumed = from_positions(record_file_stream(spark, f"{src}/*"), job.stored_positions(spark, f"{work}/t1"))
    stored = job.read_tables(spark, f"{work}/t1")
    job.start_corpus_stream(
        spark, resumed, "play-lines", f"{work}/t2", f"{work}/ck2", available_now=True, stored_tables=stored
    ).await_termination()
    assert _counts(spark, f"{work}/t2") == {"a": 1, "b": 2, "c": 2, "d": 1}


def test_replaying_a_micro_batch_changes_nothing(spark):
    work = new_work_dir(spark, "stream-replay")
    # Made-up keyed totals of one micro-batch for the test.
    batch = spark.createDataFrame(
        [("word", "to", 3, None), ("word", "be", 1, None), ("phrase", "To be", 1, None), ("stat", "records", 2, None),
         ("position", "0", 2, 41)],
        "kind string, key string, count bigint, max_offset bigint",
    )
    write = job._write_batch(spark, f"{work}/tables", "play-lines", None)
    write(batch, 7)
    first = {name: sorted(df.collect()) for name, df in job.read_tables(spark, f"{work}/tables").items()}
    write(batch, 7)
    again = {name: sorted(df.collect()) for name, df in job.read_tables(spark, f"{work}/tables").items()}
    assert first == again
    assert {r.word: r["count"] for r in first[job.WORD_COUNT]} == {"to": 3, "be": 1}
    assert [(r.partition, r.next_offset) for r in job.stored_positions(spark, f"{work}/tables").collect()] == [(0, 42)]


def test_state_provider_defaults_to_rocksdb(spark):
    from quillcount.streaming.corpus_job import ROCKSDB_PROVIDER, STATE_PROVIDER_CONF, use_rocksdb_state_if_unset

    use_rocksdb_state_if_unset(spark)
    assert spark.conf.get(STATE_PROVIDER_CONF) == ROCKSDB_PROVIDER


def test_without_deduplication_each_delivery_counts(spark):
    work = new_work_dir(spark, "stream-nodedup")
    # Made-up topic records for the test: the same offset delivered twice.
    _write_batches(spark, f"{work}/src", [[("play-lines", 0, 1, "to be")], [("play-lines", 0, 1, "to be")]])
    records = record_file_stream(spark, f"{work}/src/*", max_files_per_trigger=1)
    job.start_corpus_stream(
        spark, records, "play-lines", f"{work}/a", f"{work}/cka", available_now=True, deduplicate=False
    ).await_termination()
    assert _counts(spark, f"{work}/a") == {"to": 2, "be": 2}
    records = record_file_stream(spark, f"{work}/src/*", max_files_per_trigger=1)
    job.start_corpus_stream(spark, records, "play-lines", f"{work}/b", f"{work}/ckb", available_now=True).await_termination()
    assert _counts(spark, f"{work}/b") == {"to": 1, "be": 1}


def test_kafka_options():
    import json

    from quillcount.streaming.sources import kafka_options

    opts = kafka_options("broker:9092", "play-lines", {0: 888, 1: 5}, maxOffsetsPerTrigger=1000)
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "play-lines"
    assert json.loads(opts["startingOffsets"]) == {"play-lines": {"0": 888, "1": 5}}
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert kafka_options("b", "t")["startingOffsets"] == "latest"
    with pytest.raises(ValueError):
        kafka_options("b", "")


def test_duckdb_utf8_repair_matches_spark(spark):
    import random

    import duckdb

    from quillcount.functions.text import decode_utf8
    from quillcount.plans.stream_queries import duckdb_utf8_repair

    rng = random.Random(5)
    # Made-up byte strings for the test, many of them deliberately invalid UTF-8.
    alphabet = [0x41, 0x7F, 0x80, 0xBF, 0xC0, 0xC2, 0xDF, 0xE0, 0xE1, 0xED, 0xEE, 0xEF, 0xF0, 0xF1, 0xF4, 0xF5, 0xFF, 0x9F, 0xA0, 0x8F, 0x90]
    samples = [bytes(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    samples += ["héllo wörld 😀".encode(), b"", bytes([0x61, 0xFF, 0x62])]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, b BLOB)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(samples)))
    duck = dict(con.execute(f"SELECT i, {duckdb_utf8_repair('b')} FROM t").fetchall())
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(samples)], "i int, b binary")
    ours = {r.i: r.s for r in df.select("i", decode_utf8(F.col("b")).alias("s")).collect()}
    assert ours == duck
    assert ours[len(samples) - 1] == "a\ufffdb"


def test_a_micro_batch_is_worked_out_once(spark):
    work, worked_out = new_work_dir(spark, "stream-once"), spark.sparkContext.accumulator(0)
    spark.createDataFrame([("to", 5)], "word string, count bigint").write.parquet(f"{work}/seed")

    def counted(row):
        worked_out.add(1)
        return row

    # Made-up totals of one micro-batch for the test.
    totals = spark.sparkContext.parallelize([("word", "to", 3, None), ("word", "be", 1, None)], 1).map(counted)
    batch = spark.createDataFrame(totals, "kind string, key string, count bigint, max_offset bigint")
    job._write_batch(spark, f"{work}/tables", "play-lines", f"{work}/seed")(batch, 0)
    assert {r.word: r["count"] for r in job.read_tables(spark, f"{work}/tables")["word_count"].collect()} == {"to": 8, "be": 1}
    assert worked_out.value == 2
