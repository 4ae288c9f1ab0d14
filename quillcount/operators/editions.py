"""Compare each edition of a file with the text it replaced."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quillcount.functions.text import is_hidden_path, is_kept_line, strip_bom_and_cr, trim_phrase
from quillcount.operators.corpus import trim_lines
from quillcount.sources.corpus import clean_corpus_lines


def kept_in_order(old: list[str], new: list[str]) -> int:
    """Length of the longest sequence that both lists contain in order, gaps allowed.

    A row of the usual table of lengths grows by at most one from column to
    column, so the bits of one integer hold it, with a zero where it grows.
    An addition then works out the next row for all columns at once.
    """
    start, least = 0, min(len(old), len(new))
    while start < least and old[start] == new[start]:
        start += 1
    end = 0
    while end < least - start and old[-1 - end] == new[-1 - end]:
        end += 1
    old, new = old[start : len(old) - end], new[start : len(new) - end]
    places: dict[str, int] = {}
    for i, phrase in enumerate(old):
        places[phrase] = places.get(phrase, 0) | 1 << i
    full = row = (1 << len(old)) - 1
    for phrase in new:
        if phrase in places:
            met = row & places[phrase]
            row = (row + met | row - met) & full
    return start + end + len(old) - row.bit_count()


@F.arrow_udf(StructType().add("kept", LongType()).add("common", LongType()))
def compared(old: pa.Array, new: pa.Array) -> pa.Array:
    """Phrases kept in order and phrases in common, for each two texts."""
    found = []
    for a, b in zip(old, new, strict=True):
        a, b = a.as_py(), b.as_py()
        found.append({"kept": kept_in_order(a, b), "common": (Counter(a) & Counter(b)).total()})
    return pa.array(found, pa.struct([("kept", pa.int64()), ("common", pa.int64())]))


def phrases_of(lines: Column) -> Column:
    """The phrases of a list of lines, in order; none for a null list."""
    clean = F.transform(F.filter(lines, lambda line: line.isNotNull()), strip_bom_and_cr)
    return F.coalesce(F.transform(F.filter(clean, is_kept_line), trim_phrase), F.array().cast("array<string>"))


def edition_changes(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per revision, how many phrases it kept in order, moved, added and removed.

    A file's first revision is compared with its corpus lines, each later one
    with the revision before. Phrases in common that did not stay in order
    have moved. Only lines of revised files are put together, one file a row,
    as the revisions hold theirs. A file without text has no phrases, and
    revisions of hidden files are left out.
    """
    editions = revisions.where(~is_hidden_path(F.col("file_path"))).select(
        "revision_id", "file_path", "revised_at", phrases_of(F.col("lines")).alias("new")
    )
    first = trim_lines(clean_corpus_lines(lines.join(editions.select("file_path").distinct(), "file_path", "left_semi"), kept_only=True))
    texts = first.groupBy("file_path").agg(F.array_sort(F.collect_list(F.struct("line_no", "phrase"))).getField("phrase").alias("text"))
    before = F.lag("new").over(Window.partitionBy("file_path").orderBy("revised_at", "revision_id"))
    paired = editions.withColumn("before", before).join(texts, "file_path", "left")
    old = F.coalesce("before", "text", F.array().cast("array<string>"))
    n = paired.select("revision_id", "file_path", F.size(old).alias("n_old"), F.size("new").alias("n_new"), compared(old, F.col("new")).alias("c"))
    return n.select(
        "revision_id",
        "file_path",
        "c.kept",
        (F.col("c.common") - F.col("c.kept")).alias("moved"),
        (F.col("n_new") - F.col("c.common")).alias("added"),
        (F.col("n_old") - F.col("c.common")).alias("removed"),
    )
