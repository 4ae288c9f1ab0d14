"""Reports over whole tables, the classifiers' networks against plain loops, and the stages of the corpus pipeline."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from quillcount.llm import bpe, learning, line_dedup, passages, quality, toxicity
from quillcount.session import new_work_dir
from tests.llm.test_text_operators import made_up_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def tables(spark):
    """Documents and labels made up for the test; a grumbling word marks bad and toxic texts."""
    rng = random.Random(8)
    docs, labels = made_up_documents(), []
    for i in range(1000, 1700):
        words = [rng.choice(["pa", "ri", "to", "mu", "ke"]) + rng.choice(["na", "si", "vu", "le"]) for _ in range(rng.randint(20, 60))]
        bad = i % 3 == 0
        if bad:
            for _ in range(5):
                words.insert(rng.randint(0, len(words)), "zzgrumble")
        docs.append((i, " ".join(words)))
        labels.append((i, int(bad), int(not bad)))
    folder = new_work_dir(spark, "tables")
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("operator,report,columns", [
    (passages.remove_repeated_passages, passages.repeated_passages_report, ["n_words", "n_removed"]),
    (line_dedup.drop_repeated_lines, line_dedup.repeated_lines_report, ["n_lines", "n_dropped"]),
])
def test_digests_are_of_the_kept_text(spark, tables, operator, report, columns):
    kept = operator(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).collect()
    got = {r.doc_id: tuple(r)[1:] for r in report(spark, tables).select("doc_id", *columns, "kept_sha256").collect()}
    assert got == {r.doc_id: (*(r[c] for c in columns), digest(r.text)) for r in kept}


def test_token_digests(spark, tables):
    vocabulary = bpe.load_vocabulary()
    library = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = {i: t or "" for i, t in made_up_documents()}
    got = {r.doc_id: r for r in bpe.round_trip_report(spark, tables).collect()}
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (len(ids), digest(" ".join(map(str, ids))), digest(text))


@pytest.mark.parametrize("report,column,parts,part,threshold", [
    (quality.quality_report, "quality", 5, 0, 0.3), (toxicity.toxicity_report, "toxic", 3, 1, 0.7),
])
def test_held_out_labels_are_not_learnt(spark, tables, report, column, parts, part, threshold):
    rows = {r.doc_id: r for r in report(spark, tables).collect()}
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == part)
        assert r.predicted == int(r.score >= threshold)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = [(r[column], rows[r.doc_id].predicted) for r in labels.collect() if rows[r.doc_id].held_out]
    assert sum(a == b for a, b in held) >= 0.9 * len(held) > 50
    # With the held-out labels turned round, every score stays as it was.
    other = new_work_dir(spark, "turned")
    spark.read.parquet(f"{tables}/documents.parquet").write.parquet(f"{other}/documents.parquet")
    turned = F.when(quality.held_out("doc_id", parts, part), 1 - F.col(column)).otherwise(F.col(column))
    labels.withColumn(column, turned).write.parquet(f"{other}/labels.parquet")
    assert {r.doc_id: r.score for r in report(spark, other).collect()} == pytest.approx({i: r.score for i, r in rows.items()}, abs=1e-4)


TEXTS = [b"", b"one", b"To be, or not to be", b"a b c d e f g", b"", b"two words", b"   "]


def test_convolution_matches_plain_loops():
    network, rng = toxicity.ConvolutionalNetwork(), np.random.default_rng(1)
    network.bias[:] = rng.normal(0, 0.1, len(network.bias))
    network.out[:] = rng.normal(0, 1, len(network.out))
    slots, first = toxicity.word_slots(TEXTS)
    for k, got in enumerate(network.logits(slots, first)):
        words = network.embedding[slots[first[k] : first[k + 1]]]
        want, column = float(network.base[0]), 0
        for width, filters in zip(toxicity.WIDTHS, network.filters, strict=True):
            for f in range(toxicity.FILTERS):
                sums = [sum(float(words[at + j] @ filters[j][:, f]) for j in range(width)) for at in range(len(words) - width + 1)]
                want += max(0.0, max(sums, default=-math.inf) + float(network.bias[column])) * float(network.out[column])
                column += 1
        assert got == pytest.approx(want, abs=1e-4), TEXTS[k]


def test_pooled_network_matches_plain_loops():
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (quality.WORDS, quality.SIZE)).astype(np.float32)
    inputs = quality.pooled(TEXTS, vectors)
    network = quality.Network(rng.normal(0, 1, (40, quality.SIZE)), rng.integers(0, 2, 40).astype(float), 0.4, epochs=2)
    w1, b1, w2, b2 = network.weights
    for text, pooled, got in zip(TEXTS, inputs, network.scores(inputs), strict=True):
        slots, _ = quality._slots([text])
        mean = [sum(float(vectors[s, d]) for s in slots) / max(1, len(slots)) for d in range(quality.SIZE)]
        assert pooled == pytest.approx(mean, abs=1e-5)
        scaled = [(m - a) / s for m, a, s in zip(mean, network.mean, network.spread, strict=True)]
        inner = [max(0.0, sum(x * w for x, w in zip(scaled, w1[:, h], strict=True)) + b1[h]) for h in range(len(b1))]
        logit = sum(i * w for i, w in zip(inner, w2, strict=True)) + b2[0]
        assert got == pytest.approx(1 / (1 + math.exp(-(logit * network.factor + network.shift))), abs=1e-5)


def test_repeated_ids_bring_one_row_each(spark):
    rows = spark.range(3000).select(F.lit("a").alias("id"), F.lit(1).alias("label"), F.col("id").alias("value"))
    assert [tuple(r) for r in learning.one_for_each_id(rows).collect()] == [(1, 0)]


@pytest.mark.parametrize("module,report", [(quality, quality.quality_report), (toxicity, toxicity.toxicity_report)])
def test_texts_are_not_moved_to_their_labels(spark, tables, monkeypatch, module, report):
    plans = []

    def planned(rows, counts, held):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return learning.in_shards(rows, counts, held)

    monkeypatch.setattr(module, "in_shards", planned)
    report(spark, tables)
    # What lies between the texts' scan and the first step in Python.
    from_texts = plans[0].split("MapInArrow")[-1].split("Scan")[0]
    assert "Exchange" not in from_texts and "Join" not in from_texts


class Seen:
    """Has one weight for each row, and every row that is learnt moves its own."""

    def __init__(self, rows: int):
        self.weights = [np.zeros(rows, np.float32)]

    def slopes(self, inputs, labels, weights):
        slopes = np.zeros_like(self.weights[0])
        slopes[np.frombuffer(b"".join(inputs), np.int32)] = -weights
        return [slopes]


def test_every_labelled_row_is_learnt_or_held_back(spark):
    number = 30_000
    ids = pd.DataFrame({"doc_id": range(number), "label": [int(i % 50 == 0) for i in range(number)]})
    known, counts = learning.label_of_each_id(spark.createDataFrame(ids), "label")
    assert counts == {0: number * 49 // 50, 1: number // 50}
    little_endian = F.unhex(F.concat(*[F.lpad(F.hex(F.shiftright("doc_id", 8 * k).bitwiseAND(255)), 2, "0") for k in range(4)]))
    rows = learning.in_shards(known.select("label", little_endian.alias("input")), counts, held=4)
    assert rows.rdd.getNumPartitions() == number // learning.SHARD_ROWS + 1
    held = {int(np.frombuffer(r.input, np.int32)[0]) for r in rows.where("held").collect()}
    network = Seen(number)
    learning.train(network, rows, 0.01, 1, 64)
    assert number / 5 < len(held) < number / 3
    assert set(np.flatnonzero(network.weights[0] == 0)) == held


def test_pipeline_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        left[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == before.columns
    good = {r.doc_id for r in left["quality"] if r.doc_id >= 1000}
    assert sum(i % 3 == 0 for i in good) < 10 and sum(i % 3 > 0 for i in good) > 450
    lines = [line.strip().lower() for r in left["line dedup"] for line in (r.text or "").split("\n") if len(line.strip()) >= 10]
    assert len(lines) == len(set(lines))
    kept = {r.doc_id for r in left["near copies"]}
    assert good - kept == set() and len(kept) == len(left["near copies"])
    assert {r.doc_id for r in left["mixing"]} <= kept and len(left["mixing"]) > len(kept)
    assert len(left["tokens"]) == len(left["mixing"])
