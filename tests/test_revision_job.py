"""Tables kept right through revisions, and what each edition changed."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from quillcount.operators.editions import edition_changes, kept_in_order
from quillcount.plans import revised_corpus, revision_job
from quillcount.plans.corpus_tables import corpus_lines
from quillcount.sources.corpus import read_table
from tests.conftest import assert_same_rows, duck_connect, rows_of_spark


@pytest.mark.parametrize("which", ["odd", "small"])
def test_tables_match_duckdb(spark, odd_dir, small_dir, which):
    tables_dir = odd_dir if which == "odd" else small_dir
    assert_same_rows(revision_job.revise_corpus_job(spark, tables_dir), duck_connect(tables_dir), revision_job.REVISE_CORPUS_JOB_SQL, which)


def longest(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def test_kept_in_order_matches_the_table_of_lengths():
    rng = random.Random(3)
    for _ in range(2000):
        a, b = (rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(0, 12)) for _ in range(2))
        assert kept_in_order(a, b) == longest(a, b), (a, b)


def test_changes_of_small_editions(spark):
    lines = spark.createDataFrame(
        [("a", 2, "two"), ("a", 1, "﻿one\r"), ("a", 10, " ten"), ("a", 10, " ten"), ("a", 3, "<3%>"), ("_a", 1, "x"), ("b", 1, "b")],
        "file_path string, line_no long, line string",
    )
    revisions = spark.createDataFrame(
        [(5, "a", 1, ["ten", None, "one", "<x>", "", "two", "two"]), (4, "a", 2, None), (6, "a", 2, ["two"]), (7, "_a", 1, ["x"]), (8, "n", 1, [" "]), (9, "b", 1, [])],
        "revision_id long, file_path string, revised_at long, lines array<string>",
    )
    got = {tuple(r) for r in edition_changes(lines, revisions).collect()}
    assert got == {(5, "a", 2, 1, 1, 0), (4, "a", 0, 0, 0, 4), (6, "a", 0, 0, 1, 0), (8, "n", 0, 0, 1, 0), (9, "b", 0, 0, 0, 1)}


def test_changes_match_lists_of_phrases(spark, odd_dir):
    """Every edition compared by plain loops over the phrases that the corpus rules give."""
    phrases = revised_corpus.ops.trim_lines(corpus_lines(spark, odd_dir, kept_only=True)).orderBy("file_path", "line_no").collect()
    texts: dict[str, list[str]] = {}
    for r in phrases:
        texts.setdefault(r.file_path, []).append(r.phrase)
    want = Counter()
    revisions = read_table(spark, odd_dir, "file_revisions").orderBy("revised_at", "revision_id").collect()
    for r in revisions:
        if r.file_path.rsplit("/", 1)[-1][0] in "_.":
            continue
        lines = [line.removeprefix("﻿").removesuffix("\r") for line in r.lines or [] if line is not None]
        new = [line.strip("".join(map(chr, range(33)))) for line in lines if line and line[0] != "<"]
        old = texts.get(r.file_path, [])
        kept, common = longest(old, new), (Counter(old) & Counter(new)).total()
        want[r.revision_id, r.file_path, kept, common - kept, len(new) - common, len(old) - common] += 1
        texts[r.file_path] = new
    assert rows_of_spark(revised_corpus.edition_changes(spark, odd_dir)) == want
