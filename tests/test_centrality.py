"""Speaker centrality against a small dense computation."""

from __future__ import annotations

import numpy as np
import pytest

from quillcount.operators.centrality import speaker_centrality
from quillcount.plans import speakers
from tests.conftest import duck_connect


def dense_scores(names, counts):
    """The scores by solving the linear system of all speakers at once."""
    n = len(names)
    at = {name: i for i, name in enumerate(names)}
    matrix = np.zeros((n, n))
    for speaker, answered, count in counts:
        matrix[at[answered], at[speaker]] = count
    given = matrix.sum(axis=0)
    matrix = np.where(given > 0, matrix / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n)), strict=True))


@pytest.mark.parametrize("which", ["odd", "small"])
def test_scores_of_the_corpus(spark, odd_dir, small_dir, which):
    tables_dir = odd_dir if which == "odd" else small_dir
    rows = speakers.speaker_centrality(spark, tables_dir).collect()
    links = duck_connect(tables_dir).execute(speakers.SPEAKER_ANSWERS_SQL).fetchall()
    want = dense_scores([r.speaker for r in rows], links)
    assert {r.speaker for r in rows} == {r.speaker for r in speakers.speaker_line_counts(spark, tables_dir).where("speeches > 0").collect()}
    for r in rows:
        assert r.score == pytest.approx(want[r.speaker], rel=1e-9)
        assert r.answers_given == sum(n for a, _, n in links if a == r.speaker)
        assert r.answers_received == sum(n for _, b, n in links if b == r.speaker)


def test_a_speaker_who_never_answers(spark):
    # Speeches made up for the test: Eve speaks first, so she answers nobody, and Zed speaks alone.
    said = [("a", 1, "Eve"), ("a", 5, "Bob"), ("a", 6, "Bob"), ("a", 9, "Ann"), ("a", 12, "Bob"), ("b", 1, "Zed"), ("c", 2, "Ann")]
    rows = speaker_centrality(spark.createDataFrame(said, "file_path string, line_no long, speaker string")).collect()
    want = dense_scores(["Eve", "Bob", "Ann", "Zed"], [("Bob", "Eve", 1), ("Ann", "Bob", 1), ("Bob", "Ann", 1)])
    assert {r.speaker: r.score for r in rows} == pytest.approx(want, rel=1e-9)
    assert sum(r.answers_given for r in rows) == sum(r.answers_received for r in rows) == 3


def test_no_speeches(spark):
    assert speaker_centrality(spark.createDataFrame([], "file_path string, line_no long, speaker string")).collect() == []
