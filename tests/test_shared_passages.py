"""Shared passages against a count of every run of words."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from quillcount.operators import shared_passages as sp


def every_maximal_passage(texts: dict, shortest: int) -> dict:
    files = defaultdict(set)
    for name, words in texts.items():
        for i in range(len(words)):
            for j in range(i + shortest, len(words) + 1):
                files[tuple(words[i:j])].add(name)
    longest = defaultdict(int)
    for run, held in files.items():
        for part in (run[1:], run[:-1]):
            longest[part] = max(longest[part], len(held))
    return {" ".join(run): (len(run), len(held)) for run, held in files.items() if len(held) > 1 and longest[run] < len(held)}


def made_up_texts(seed: int) -> dict:
    """Texts made up for the test: quotations from common sources, repeats within a file, and a copied file."""
    rng = random.Random(seed)
    sources = [[rng.choice("abcdefgh") for _ in range(40)] for _ in range(3)]
    texts = {}
    for name in range(9):
        words = []
        for _ in range(rng.randint(1, 4)):
            source, at = rng.choice(sources), rng.randint(0, 30)
            words += source[at : at + rng.randint(2, 25)] + rng.choices("abcdefghij", k=rng.randint(0, 4))
        texts[f"f{name}"] = words
    texts["copy"] = list(texts["f3"])
    texts["repeats"] = ["a", "b"] * 15
    texts["repeats too"] = ["x"] + ["a", "b"] * 12
    texts["one"] = ["a"]
    return texts


@pytest.mark.parametrize("seed,block", [(1, 4096), (2, 7)])
def test_passages_match_a_full_count(spark, monkeypatch, seed, block):
    monkeypatch.setattr(sp, "BLOCK_WORDS", block)
    monkeypatch.setattr(sp, "LINES_TOGETHER", block)
    rng, texts, lines = random.Random(seed), made_up_texts(seed), []
    for name, words in texts.items():
        at = number = 0
        while at < len(words):
            size = rng.randint(0, 6)
            lines.append((name, number, rng.choice([" ", ", ", "... "]).join(words[at : at + size]).upper()))
            at, number = at + size, number + rng.randint(1, 3000)
    phrases = spark.createDataFrame(lines, "file_path string, line_no long, phrase string").repartition(3)
    want = every_maximal_passage(texts, 4)
    rows = sp.shared_passages(phrases, shortest=4).collect()
    assert {r.passage: (r.words, r.files) for r in rows} == want
    assert len(rows) == len(want) > 20


def test_words_said_once_are_not_named(spark):
    # Texts made up for the test: one sentence in common, all else said once.
    own = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = own("s", 15)
    lines = [("a", 1, own("a", 3000)), ("a", 1, own("a", 3000)), ("a", 2, shared), ("b", 1, shared), ("b", 5000, own("b", 3000))]
    texts = sp.repeated_texts(spark.createDataFrame(lines, "file_path string, line_no long, phrase string"), 12).collect()
    places = {(t.file, run.place) for t in texts for run in t.runs}
    assert {(1, 3000 + i) for i in range(4)} | {(2, i) for i in range(4)} <= places
    assert len(places) < 40


def test_no_lines(spark):
    assert sp.shared_passages(spark.createDataFrame([], "file_path string, line_no long, phrase string")).collect() == []
