"""The whole line-to-count pipeline against a plain Python model of the rules."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from quillcount.operators import corpus as ops
from quillcount.sources.corpus import clean_corpus_lines
from tests.test_tokenizer import ten_passes

# Made-up line fragments for the test, chosen to hit every rule: markup,
# indentation, a byte-order mark, a trailing CR, delimiters and mixed case.
PIECES = ["<", "</A>", "\t", " ", "\ufeff", "\r", "a", "B", "Who?", "É", ",", ".", "(", ")", "[", "]", ";", ":", "!", "  "]


def model_counts(rows):
    seen = {}
    for path, no, line in rows:
        base = path.rsplit("/", 1)[-1]
        if base.startswith("_") or base.startswith("."):
            continue
        seen[(path, no)] = line
    counts = Counter()
    lines = 0
    for line in seen.values():
        if line.startswith("\ufeff"):
            line = line[1:]
        if line.endswith("\r"):
            line = line[:-1]
        if line == "" or line.startswith("<"):
            continue
        lines += 1
        phrase = line.strip("".join(chr(c) for c in range(0x21)))
        counts.update(t.lower() for t in ten_passes(phrase))
    return counts, lines


line_text = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
row = st.tuples(st.sampled_from(["c/a.txt", "c/b.txt", "c/_h.txt", "c/.x.md"]), st.integers(1, 6), line_text)


@settings(max_examples=6, deadline=None)
@given(st.lists(row, min_size=1, max_size=40))
def test_counts_match_the_model(spark, rows):
    # Rows with the same file and line number are copies, as a re-ingested file gives.
    first = {}
    for path, no, line in rows:
        first.setdefault((path, no), line)
    table = [(path, no, first[(path, no)]) for path, no, _ in rows]
    df = spark.createDataFrame(table, "file_path string, line_no bigint, line string")
    phrases = ops.trim_lines(clean_corpus_lines(df, kept_only=True), keys=[])
    got = {r.word: r["count"] for r in ops.word_counts(ops.words(phrases)).collect()}
    totals = ops.line_totals(phrases).collect()[0]
    want, lines = model_counts(table)
    assert got == dict(want)
    assert totals.processed_lines == lines
    assert totals.word_count == sum(want.values())
