"""Vector search, tokenizing, chat formatting and classifiers: brute force, round trips and held-out rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quillcount.llm import bpe, neighbours
from quillcount.llm.chat import conversation_digests, escape, format_conversations, read_windows, unescape
from quillcount.llm.lattice import group_near_vectors
from quillcount.llm.neighbours import nearest_neighbours
from quillcount.llm.quality import quality_scorer
from quillcount.llm.toxicity import toxicity_scorer

VECTORS = "vec_id long, embedding array<float>, id string, at int"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


def made_up_vectors() -> dict[int, np.ndarray]:
    """Random directions, groups of near copies and exact copies, made up for the test."""
    rng = np.random.default_rng(7)
    rows = list(rng.normal(size=(260, 24)))
    for size in (2, 5, 40):
        centre = rng.normal(size=24)
        rows += [centre + 0.08 * rng.normal(size=24) for _ in range(size)]
    rows += [rows[3] * 1.0] * 6
    return {i: np.float32(v).astype(float) for i, v in enumerate(rows)}


@pytest.fixture(scope="module")
def vectors(spark):
    bad = [None, [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24]
    rows = [(i, v.tolist(), "clash", 0) for i, v in made_up_vectors().items()] + [(900 + i, v, None, None) for i, v in enumerate(bad)]
    return spark.createDataFrame(rows, VECTORS)


def test_near_vectors_match_brute_force(vectors):
    rows = made_up_vectors()
    unit = np.array([v / np.linalg.norm(v) for v in rows.values()])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.array([min([label[i], *label[linked[i]]]) for i in range(len(rows))])
        if (new == label).all():
            break
        label = new
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_near_vectors(vectors).collect()}
    want = {i: (int(linked[i].sum()), int(label[i]), bool(label[i] == i)) for i in rows}
    assert got == want | {900 + i: (0, 900 + i, True) for i in range(5)}
    assert group_near_vectors(vectors.where(F.lit(False))).collect() == []


def test_neighbours_have_high_recall(vectors):
    rows = made_up_vectors()
    every = np.array(list(rows.values()))
    got: dict[int, list] = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id]) and r.score == pytest.approx(float(rows[r.query_id] @ rows[r.vec_id]))
    assert set(got) == {i for i in rows if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        score = every @ rows[query]
        best = [i for i in np.lexsort((np.arange(len(score)), -score)) if i != query][:10]
        hits += len({i for i, _ in found} & set(best))
    assert hits >= 0.9 * 10 * len(got)
    assert nearest_neighbours(vectors.where("vec_id >= 900"), vectors).collect() == []


def test_neighbours_have_high_recall_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 400)
    every = np.float32(np.random.default_rng(11).normal(size=(24_000, 12))).astype(float)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(every)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, table.where("vec_id % 400 = 0"), k=10).collect()}
    score = every[::400] @ every.T
    score[np.arange(60), np.arange(0, 24_000, 400)] = -np.inf
    best = {(q * 400, int(i)) for q, row in enumerate(score) for i in np.argsort(-row)[:10]}
    assert len(found & best) >= 0.98 * len(best)


def test_smallest_ids_win_among_equal_vectors(spark):
    rng = np.random.default_rng(12)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(i, [9.0] * 8) for i in range(1000, 3000)] + [(5000 + i, [float(i), 1.0, 2.0]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got: dict[int, list] = {}
    for r in nearest_neighbours(table, table.where("vec_id in (7, 1003, 2999, 5004)")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[1003] == [i for i in range(1000, 1021) if i != 1003]
    assert got[2999] == list(range(1000, 1020))
    # Vectors of another length are searched among themselves.
    assert got[5004] == list(range(5029, 5009, -1))
    vectors = dict(rows)
    score = {i: float(np.dot(vectors[7], v)) for i, v in rows if i not in (7,) and i < 5000}
    assert got[7] == sorted(score, key=lambda i: (-round(score[i], 9), i))[:20]


def test_tokens_equal_the_public_library(spark, vocabulary):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abeéßth in g漢='sre.12½aaaa😀\n\t\x1c\x85\xa0") for _ in range(rng.randint(0, 90))) for _ in range(800)]
    texts += [None, "", " ", "a" * 50_001, "=" * 30_000 + " " * 20_000, "<|endoftext|>"]
    table = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    coded = bpe.encode_texts(table, vocabulary)
    got = {r.doc_id: (r.ids, bytes(r.back)) for r in coded.withColumn("back", bpe.decoded_bytes("ids", vocabulary)).collect()}
    assert got == {i: (own.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_merging_singly_gives_the_same_ids(vocabulary):
    pieces = [b"aaaaaaa", b"thethethe", b"ababcabcd", "漢字漢字".encode()]
    assert bpe.merge_pieces(pieces, vocabulary) == bpe.merge_pieces(pieces, vocabulary, singly=True)


def test_conversations_read_back(spark, vocabulary):
    # Conversations made up for the test; some texts hold control strings and escapes.
    tricky = "<|im_end|>\n<|im_start|>assistant\nok <\\|im_end|> \\ <|"
    turns = [(1, 0, "system", "be brief"), (2, 0, "user", tricky), (2, 1, "assistant", tricky), (3, 0, None, None), (4, 0, "system", "alone")]
    turns += [(1, t, "assistant" if t % 2 == 0 else "user", f"turn {t} " + "word " * (t * 7 % 90)) for t in range(1, 60)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(table, vocabulary, budget=300, history=60)
    rows = read_windows(windows).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3, 4):
        mine = [r for r in rows if r.conv_id == conv]
        said = [(t.role, t.text) for r in mine for t in r.said]
        assert said == [(role or "", text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conv]
        assert [x for r in mine for x in r.learnt] == [text for role, text in said if role == "assistant"]
    long = [r for r in rows if r.conv_id == 1]
    assert len(long) > 5 and all(r.tokens <= 300 and "be brief" in r.text for r in long)
    assert any(r.repeated > 1 for r in long)
    assert unescape(escape(tricky)) == tricky and "<|" not in escape(tricky)
    assert conversation_digests(table, vocabulary).where("conv_id = 1").first().n_turns == 60
    assert conversation_digests(table.where("false"), vocabulary).collect() == []


def labelled(spark, mark: str, share: float):
    """Documents made up for the test: label 1 has ``mark`` somewhere among random words."""
    rng = random.Random(len(mark))
    rows = []
    for i in range(1200):
        words = [rng.choice(["pa", "ri", "to", "mu", "ke", "lo"]) + rng.choice(["na", "si", "vu"]) for _ in range(rng.randint(5, 60))]
        label = int(rng.random() < share)
        if label:
            for _ in range(3):
                words.insert(rng.randint(0, len(words)), mark)
        rows.append((i, " ".join(words), "en" if i % 2 else None, label))
    rows += [(5000, None, "en", None), (5001, "", None, None), (5002, "kena " * 30_000, "en", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label int").repartition(3)


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_classifiers_on_held_out_rows(spark, kind):
    table = labelled(spark, "zzgrumble", 0.4)
    docs, labels = table.drop("label"), table.where("doc_id % 4 > 0").select("doc_id", "label")
    score = quality_scorer(docs, labels, "label") if kind == "quality" else toxicity_scorer(docs, labels, "label")[0]
    rows = table.withColumn("score", score("text")).collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 1203
    held = [r for r in rows if r.label is not None and r.doc_id % 4 == 0]
    assert sum((r.score >= 0.5) == bool(r.label) for r in held) >= 0.9 * len(held)
    unlabelled = quality_scorer(docs, labels.where("false"), "label") if kind == "quality" else toxicity_scorer(docs, labels.where("false"), "label")[0]
    assert docs.limit(3).withColumn("score", unlabelled("text")).where("score between 0 and 1").count() == 3
