"""The revised corpus, and likely misspellings in it."""

from __future__ import annotations

import random

import pytest

from quillcount.operators.misspellings import likely_misspellings
from quillcount.operators.revisions import revised_lines
from quillcount.plans import revised_corpus
from tests.conftest import assert_same_rows, duck_connect


@pytest.mark.parametrize("which", ["odd", "small"])
def test_misspellings_match_duckdb(spark, odd_dir, small_dir, which):
    tables_dir = odd_dir if which == "odd" else small_dir
    assert_same_rows(revised_corpus.likely_misspellings(spark, tables_dir), duck_connect(tables_dir), revised_corpus.LIKELY_MISSPELLINGS_SQL, which)


def one_slip(model: str, word: str) -> bool:
    """Whether one slip turns the model into the word, by trying all slips."""
    letters = set(word)
    made = {model[:i] + model[i + 1 :] for i in range(len(model))}
    made |= {model[:i] + c + model[i + cut :] for i in range(len(model) + 1) for c in letters for cut in (0, 1)}
    made |= {model[:i] + model[i + 1] + model[i] + model[i + 2 :] for i in range(len(model) - 1)}
    return word in made - {model}


def test_misspellings_match_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé😀", k=rng.randint(3, 6))) for _ in range(500)} | {"x" * 20_000}
    counts = {w: rng.choice([1, 2, 9, 10, 20, 90, 100, 400]) for w in words}
    want = {}
    for w, n in counts.items():
        models = [(-counts[m], m) for m in words if len(m) >= 4 and counts[m] >= 10 * n and one_slip(m, w)]
        if models and len(w) >= 4:
            want[w] = (n, min(models)[1], -min(models)[0])
    rows = likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, count long"), factor=10).collect()
    assert {r.word: (r["count"], r.model, r.model_count) for r in rows} == want
    assert len(rows) == len(want) > 100


def test_a_long_common_word_without_a_partner_has_no_forms(spark):
    counts = [("x" * 20_000, 20), ("y" * 30_000, 400), ("abcd", 100), ("abce", 1)]
    rows = likely_misspellings(spark.createDataFrame(counts, "word string, count long"), factor=10).collect()
    assert [tuple(r) for r in rows] == [("abce", 1, "abcd", 100)]


def test_last_revision_replaces_a_file(spark):
    lines = spark.createDataFrame([("a", 1, "old"), ("b", 1, "stays"), ("c", 4, "withdrawn")], "file_path string, line_no long, line string")
    revisions = spark.createDataFrame(
        [(1, "a", 5, ["first"]), (2, "a", 7, ["last", None, "line"]), (3, "a", 6, ["between"]), (5, "c", 1, None), (4, "c", 1, ["x"]), (6, "new", 1, ["added"])],
        "revision_id long, file_path string, revised_at long, lines array<string>",
    )
    got = sorted(tuple(r) for r in revised_lines(lines, revisions).collect())
    assert got == [("a", 1, "last"), ("a", 3, "line"), ("b", 1, "stays"), ("new", 1, "added")]
