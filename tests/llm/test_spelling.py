"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from quillcount.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def brute_force(texts, min_length, min_count, factor):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    runs = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= min_length and n >= min_count}
    found, forms = {}, {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_edit(w, v))
        if near and -near[0][0] >= factor * n:
            forms[w] = near[0][1]
        found[w] = (n, len(near), forms.get(w), words[forms[w]] if w in forms else None)
    out = {}
    for w, row in found.items():
        root = w
        while root in forms:
            root = forms[root]
        out[w] = (*row, root)
    return out


def made_up_texts(seed: int) -> list:
    """Texts made up for the test: few letters, so that many words are near each other, and words of every frequency."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abÉß", k=rng.randint(3, 7))) for _ in range(150)] + ["Theatre", "theater", "heatre", "theatree"]
    weights = [2000 // (k + 1) for k in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=200)) for _ in range(60)]
    return [*texts, None, "", "  \n", "12 34", "x" * 50_000 + " " + "x" * 50_001, "x" * 50_000 + "," + "x" * 50_001]


@pytest.mark.parametrize("crowded", [256, 3])
def test_variants_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    texts = made_up_texts(crowded)
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int").repartition(5)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(docs, min_length=3, factor=4).collect()}
    want = brute_force(texts, 3, 2, 4)
    assert got == want
    assert any(row[4] != row[2] for row in want.values() if row[2]), "no chain of forms in the test"


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
