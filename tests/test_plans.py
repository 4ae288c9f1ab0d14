"""Physical plans: column pruning, shuffle counts, no Python in the hot path, bounded top-k."""

from __future__ import annotations

import contextlib
import io
import re

from quillcount.plans import corpus_tables as q
from quillcount.plans import documents as dq
from quillcount.plans import speakers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return plan_of(df)


def test_word_counts_plan(spark, small_dir):
    plan = plan_of(q.word_counts(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert len(re.findall(r"Exchange \(\d+\)", plan)) == 2
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas == ["struct<file_path:string,line_no:bigint,line:string>"]
    assert "PartialMerge" not in plan or "HashAggregate" in plan


def test_listing_scan_reads_one_column(spark, small_dir):
    plan = plan_of(q.count_files(spark, small_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<file_path:string>"]


def test_global_top_k_is_take_ordered(spark, small_dir):
    plan = plan_of(q.top_common_words(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(q.top_common_words_per_collection(spark, small_dir))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan.split("WindowGroupLimit", 1)[1] or plan.count("WindowGroupLimit") >= 2


def test_document_plans_stay_in_the_jvm(spark, small_dir):
    for df in (dq.documents_top_common_words(spark, small_dir), dq.documents_corpus_stats(spark, small_dir)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_set_valued_queries_skip_the_line_shuffle(spark, small_dir):
    for df in (q.phrase_sizes(spark, small_dir), q.word_sizes(spark, small_dir), q.longest_phrase_per_file(spark, small_dir)):
        plan = plan_of(df)
        assert len(re.findall(r"Exchange \(\d+\)", plan)) == 1


def test_speakers_shuffle_the_text_once(spark, small_dir):
    df = speakers.speaker_line_counts(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The scan below the second use of the lines is not run: its shuffle is the first one's.
    assert plan.count("ReusedExchange") >= 1
    assert plan.count("FileScan parquet") == 1


def test_top_k_edges(spark):
    from pyspark.sql import functions as F

    from quillcount.operators.ranking import top_k, top_k_per_group

    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "word string, count bigint")
    assert top_k(df, [F.desc("count"), F.asc("word")], 0).count() == 0
    assert [(r.rank, r.word) for r in top_k(df, [F.desc("count"), F.asc("word")], 5).collect()] == [(1, "a"), (2, "b"), (3, "c")]
    grouped = top_k_per_group(df.withColumn("g", F.lit("x")), ["g"], [F.desc("count"), F.asc("word")], 2)
    assert sorted((r.rank, r.word) for r in grouped.collect()) == [(1, "a"), (2, "b")]
