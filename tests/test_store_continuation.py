"""Streams that continue tables left by batch runs, and stores whose first write failed."""

from __future__ import annotations

import pytest
from quillcount.session import new_work_dir
from quillcount.sources.store import WORD_COUNT_SCHEMA, current_version, scan_table, upsert_table, write_table
from quillcount.streaming import corpus_job as job
from quillcount.streaming.sources import RECORD_SCHEMA, from_positions, record_file_stream


def _deliver(spark, folder, first_offset, lines):
    rows = [(None, line.encode(), "plays", 0, first_offset + i, None, 0) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/records")


def _word_counts(spark, folder):
    return {r.word: r["count"] for r in job.read_tables(spark, f"{folder}/tables")[job.WORD_COUNT].collect()}


def _catch_up(spark, folder):
    records = record_file_stream(spark, f"{folder}/records/*.parquet")
    job.start_corpus_stream(spark, records, "plays", f"{folder}/tables", f"{folder}/checkpoint", available_now=True).await_termination()
    return _word_counts(spark, folder)


def test_unknown_stored_counts_start_at_zero(spark):
    folder = new_work_dir(spark, "unknown")
    write_table(spark, f"{folder}/tables/word_count", spark.createDataFrame([("to", None), ("be", 2)], WORD_COUNT_SCHEMA), WORD_COUNT_SCHEMA)
    _deliver(spark, folder, 0, ["to be", "new"])
    assert _catch_up(spark, folder) == {"to": 1, "be": 3, "new": 1}


def test_an_unfinished_first_write_is_an_empty_table(spark):
    rows = spark.createDataFrame([("to", 3)], WORD_COUNT_SCHEMA)
    half, empty = new_work_dir(spark, "half"), new_work_dir(spark, "empty")
    # A write that stopped: its version has rows, or nothing, but no success marker.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{half}/v=00000001")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{empty}/v=00000001")
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)
    for path in (half, empty):
        assert scan_table(spark, path, WORD_COUNT_SCHEMA).count() == 0
        upsert_table(spark, path, rows, "word", WORD_COUNT_SCHEMA)
        assert current_version(spark, path) == 2
        assert [tuple(r) for r in scan_table(spark, path, WORD_COUNT_SCHEMA).collect()] == [("to", 3)]


def test_totals_go_on_over_several_runs(spark):
    folder = new_work_dir(spark, "totals")
    for run, lines in enumerate((["to be", "or not"], ["to sleep"])):
        _deliver(spark, f"{folder}/{run}", 10 * run, lines)
        records = record_file_stream(spark, f"{folder}/{run}/records/*.parquet")
        job.start_corpus_stream(spark, records, "plays", f"{folder}/tables", f"{folder}/checkpoint-{run}", available_now=True).await_termination()
    assert tuple(job.run_stats(spark, f"{folder}/tables").first()) == (3, 3, 6)
    assert _word_counts(spark, folder) == {"to": 2, "be": 1, "or": 1, "not": 1, "sleep": 1}


def test_a_topic_with_idle_partitions_resumes(spark):
    records = spark.createDataFrame([("plays", p, o) for p in range(4) for o in range(3)], "topic string, partition int, offset bigint")
    positions = spark.createDataFrame([("plays", 0, 3), ("plays", 1, 1), ("other", 2, 9)], "topic string, partition int, next_offset bigint")
    left = from_positions(records, positions).groupBy("partition").count().collect()
    assert {r.partition: r["count"] for r in left} == {1: 2, 2: 3, 3: 3}
