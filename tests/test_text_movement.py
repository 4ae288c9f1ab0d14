"""How much text the jobs move: repeats, small files and totals."""

from __future__ import annotations

from pyspark.sql import functions as F
from quillcount.sources.corpus import clean_corpus_lines, read_text_folder
from quillcount.streaming.corpus_job import record_items


def test_neighbouring_lines_stay_together(spark):
    lines = spark.range(2048).select(F.lit("corpus/a/play.txt").alias("file_path"), F.col("id").alias("line_no"), F.lit("To be").alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = clean_corpus_lines(lines.union(lines).repartition(3)).select("line_no", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.line_no for r in rows) == list(range(2048))
    assert len({(r.line_no // 1024, r.part) for r in rows}) == 2


def test_small_files_share_tasks(spark, tmp_path):
    for k in range(400):
        (tmp_path / f"{k}.txt").write_text(f"line {k}\nlast")
    lines, n_files = read_text_folder(spark, str(tmp_path))
    assert n_files == 400 and lines.count() == 800
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_a_phrase_adds_its_tokens_to_the_total_at_once(spark):
    # Records made up for the test.
    records = spark.createDataFrame([(0, 1, b"To be, or not"), (0, 2, b"..."), (0, 3, None)], "partition int, offset long, value binary")
    rows = [(r.kind, r.key, r.times) for r in record_items(records).collect()]
    assert [r for r in rows if r[:2] == ("stat", "word_count")] == [("stat", "word_count", sum(r[0] == "word" for r in rows))]
