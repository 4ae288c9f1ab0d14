"""The one-regex tokenizer against a model of the ten ordered splitting passes."""

from __future__ import annotations

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quillcount.functions.text import DELIMITERS, is_kept_line, tokens, trim_phrase, utf16_length


def split_dropping_trailing(text: str, delimiter: str) -> list[str]:
    """One splitting pass: trailing empty pieces dropped, an empty text stays one piece."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def ten_passes(phrase: str) -> list[str]:
    pieces = [phrase]
    for d in DELIMITERS:
        pieces = [p for piece in pieces for p in split_dropping_trailing(piece, d)]
    return pieces


def _spark_tokens(spark, phrases, keep_empty=True):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(phrases)], "i int, p string")
    rows = df.select("i", tokens(F.col("p"), keep_empty).alias("t")).collect()
    return {r.i: list(r.t) for r in rows}


EXAMPLES = [
    ("a, b", ["a", "b"]),
    ("a , b", ["a", "b"]),
    ("a.,b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    ("a,,b", ["a", "", "b"]),
    ("a,.b", ["a", "", "b"]),
    ("a...b", ["a", "", "", "b"]),
    ("(a)", ["", "a"]),
    ("a (b) c", ["a", "b", "", "c"]),
    ("[Aside] Go", ["", "Aside", "", "Go"]),
    ("wait...", ["wait"]),
    ("...", []),
    ("", [""]),
    ("Who? me", ["Who?", "me"]),
    ("a\tb", ["a\tb"]),
]


def test_documented_examples(spark):
    got = _spark_tokens(spark, [p for p, _ in EXAMPLES])
    for i, (phrase, want) in enumerate(EXAMPLES):
        assert got[i] == want, phrase
        assert ten_passes(phrase) == want, phrase


def test_non_empty_mode_drops_only_empty_tokens(spark):
    got = _spark_tokens(spark, [p for p, _ in EXAMPLES], keep_empty=False)
    for i, (phrase, want) in enumerate(EXAMPLES):
        assert got[i] == [t for t in want if t != ""], phrase


def test_every_short_string_over_the_delimiters(spark):
    alphabet = list(DELIMITERS) + ["a"]
    phrases = ["".join(p) for n in range(0, 5) for p in itertools.product(alphabet, repeat=n)]
    got = _spark_tokens(spark, phrases)
    bad = [p for i, p in enumerate(phrases) if got[i] != ten_passes(p)]
    assert bad == []


def test_long_delimiter_runs_take_linear_time(spark):
    import time

    phrases = ["." * 400_000, "a" + "." * 400_000 + "b", "." * 400_000 + ",", ("." * 1000 + " ") * 400]
    _spark_tokens(spark, ["a..b"])
    start = time.monotonic()
    got = _spark_tokens(spark, phrases)
    # A quadratic tokenizer needs many minutes for these.
    assert time.monotonic() - start < 20
    assert [len(got[i]) for i in range(4)] == [len(ten_passes(p)) for p in phrases]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=list(DELIMITERS) + ["a", "B", "\t", "?", "é", "😀", "-"], max_size=30), min_size=50, max_size=200))
def test_random_strings(spark, phrases):
    got = _spark_tokens(spark, phrases)
    for i, p in enumerate(phrases):
        assert got[i] == ten_passes(p), repr(p)


@pytest.mark.parametrize(
    "line,phrase,size",
    [
        ("<A>\t<1%>", None, None),
        ("", None, None),
        ("\t<Exit.>", "<Exit.>", 7),
        ("   ", "", 0),
        ("\tWho? who, WHO!", "Who? who, WHO!", 14),
        ("a  b", "a  b", 4),
        ("[Aside] Go", "[Aside] Go", 10),
        ("...", "...", 3),
        ("a\tb", "a\tb", 3),
        ("\tGo", "Go", 2),
        ("Go ", "Go", 2),
        ("a\U0001F600", "a\U0001F600", 3),
        ("\u00a0x\u00a0", "\u00a0x\u00a0", 3),
    ],
)
def test_awkward_lines(spark, line, phrase, size):
    row = spark.createDataFrame([(line,)], "line string").select(
        is_kept_line(F.col("line")).alias("kept"),
        trim_phrase(F.col("line")).alias("phrase"),
        utf16_length(trim_phrase(F.col("line"))).alias("size"),
    ).collect()[0]
    if phrase is None:
        assert not row.kept
    else:
        assert row.kept and row.phrase == phrase and row.size == size


def test_lower_casing_ignores_the_jvm_locale():
    import os
    import subprocess
    import sys

    # A separate JVM whose default locale is Turkish, where Java's own
    # lower-casing would turn ASCII I into a dotless i.
    code = (
        "from pyspark.sql import SparkSession, functions as F\n"
        "from quillcount.functions.text import to_word\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        ".config('spark.driver.extraJavaOptions', '-Duser.language=tr -Duser.country=TR').getOrCreate()\n"
        "df = s.createDataFrame([('TITLE',), ('TITLE Ω',), ('ΟΔΟΣ',)], 's string')\n"
        "print([r.w for r in df.select(to_word(F.col('s')).alias('w')).collect()])\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, cwd=root)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().splitlines()[-1] == "['title', 'title ω', 'οδος']"
