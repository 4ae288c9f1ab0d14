"""Group spelling variants: words one edit apart, found by scanning sorted word lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillcount.llm.work import stored, whole_groups

RUN = "[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lists longer than this are dealt anew by a narrower window.
CROWDED = 256


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: letter runs of the texts, A-Z in lower case, that are long and frequent enough."""
    run = F.explode(F.regexp_extract_all(F.translate(F.col(text_col), UPPER, UPPER.lower()), F.lit(RUN), F.lit(0)))
    words = docs.select(run.alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _placed(rows: DataFrame) -> DataFrame:
    """``rows(word, n, m, lo, hi)`` with the list that each belongs to.

    Two words one edit apart, the shorter of ``m`` characters, agree before
    their first difference and, but for that edit, after it. If it lies in
    ``lo`` to ``hi`` (exclusive), they share the characters before ``lo`` and
    the last ``m - hi``, which name the list.
    """
    tail = F.greatest(F.col("m") - F.col("hi"), F.lit(0))
    key = F.xxhash64("m", "lo", "hi", F.expr("substring(word, 1, lo)"), F.expr("right(word, greatest(m - hi, 0))"))
    return rows.select("word", "n", "m", "lo", "hi", tail.alias("tail"), key.alias("key"))


def _windows(lo: Column, hi: Column) -> Column:
    """The two halves of a window."""
    middle = F.floor((lo + hi) / 2).cast("int")
    return F.explode(F.array(F.struct(lo.alias("lo"), middle.alias("hi")), F.struct(middle.alias("lo"), hi.alias("hi"))))


def sorted_lists(words: DataFrame, min_length: int) -> DataFrame:
    """Each word once for every list it may have near words in.

    A word is in lists of its own length and, as the longer one, in those of
    one character less. Lists start with half of the characters in common;
    crowded ones are split by the place of the edit until few words are left
    or the place is known, so no list grows with the vocabulary for long.
    """
    length = F.length("word")
    shorter = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("m")).where(F.col("m") >= min_length)
    todo = _placed(shorter.select("word", "n", "m", _windows(F.lit(0), F.col("m") + 1).alias("at")).select("word", "n", "m", "at.*"))
    done = None
    while True:
        crowded = stored(todo.where("hi - lo > 1").groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded")
        settled = todo.join(crowded, "key", "left_anti")
        done = settled if done is None else done.unionByName(settled)
        if crowded.isEmpty():
            return done
        split = todo.join(crowded, "key", "left_semi").select("word", "n", "m", _windows(F.col("lo"), F.col("hi")).alias("at"))
        todo = stored(_placed(split.select("word", "n", "m", "at.*")), "split-lists")


class Pieces:
    """Parts of words, as code points: where each begins and how long it is."""

    def __init__(self, words: list[str], skip: np.ndarray, tail: np.ndarray):
        self.codes = np.frombuffer("".join([*words, " "]).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(lengths) - lengths + skip
        self.size = lengths - skip - tail

    def at(self, which: np.ndarray, place: int) -> np.ndarray:
        """The character at one place of the pieces named; 0 beyond their ends."""
        if place < 0:
            return np.zeros(len(which), np.uint32)
        inside = place < self.size[which]
        return np.where(inside, self.codes[np.where(inside, self.start[which] + place, 0)], 0)


def one_edit_apart(pieces: Pieces, group: np.ndarray, longer: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of pieces of one group that differ by one edit, both ways round.

    Pieces are sorted within groups. Each is held against the sorted list of
    its group's shorter pieces, place by place. Neighbours in the list that
    still share all characters so far form one range and share one row of the
    edit matrix, of which the three cells around the diagonal are kept. A
    range whose cells all exceed one edit is skipped whole.

    An edit after the end of a piece belongs to the next window, unless the
    piece is the ``last`` of its word.
    """
    listed = np.flatnonzero(~longer)
    n = len(listed)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    of_listed = group[listed]
    begins = np.concatenate(([True], of_listed[1:] != of_listed[:-1]))
    query = np.arange(len(group))
    low, high = np.searchsorted(of_listed, group, "left"), np.searchsorted(of_listed, group, "right")
    some = high > low
    query, low, high = query[some], low[some], high[some]
    cells = np.tile(np.array([[2], [0], [1]], np.int8), len(query))
    found, place = [], 0
    while len(query):
        here = pieces.at(listed, place)
        begins[1:] |= here[1:] != here[:-1]
        starts = np.flatnonzero(begins)
        number = np.cumsum(begins) - 1
        first = number[low]
        parts = number[high - 1] + 1 - first
        row = np.repeat(np.arange(len(query)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts) + first[row]
        query, cells = query[row], cells[:, row]
        low, high = starts[part], np.append(starts[1:], n)[part]
        char = here[low]
        # A piece that ends here has its distance in the cell of the query's length.
        ahead = pieces.size[query] - place
        ended = char == 0
        same = ended & (ahead == 0) & (cells[1] == 1)
        more = ended & (ahead == 1) & (cells[2] == 1) & (last[query] | (cells[1] > 0))
        found.append((query[same], listed[low[same]]))
        found.append((query[more], listed[low[more]]))
        found.append((listed[low[more]], query[more]))
        query, low, high, char, cells = query[~ended], low[~ended], high[~ended], char[~ended], cells[:, ~ended]
        left = np.minimum(cells[0] + (char != pieces.at(query, place - 1)), cells[1] + 1)
        middle = np.minimum(np.minimum(cells[1] + (char != pieces.at(query, place)), cells[2] + 1), left + 1)
        right = np.minimum(cells[2] + (char != pieces.at(query, place + 1)), middle + 1)
        cells = np.minimum(np.stack((left, middle, right)), 2).astype(np.int8)
        alive = cells.min(axis=0) <= 1
        query, low, high, cells = query[alive], low[alive], high[alive], cells[:, alive]
        place += 1
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """For each of ``words(word, n)`` with a word one edit away: how many there are, and the most frequent.

    Returns ``(word, n_near, near, near_n)``; ties go to the word that is
    smaller in code-point order. Words must be distinct.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key = table["key"].to_numpy()
            # Lists of a single word have no pairs.
            several = np.zeros(len(key), bool)
            several[1:] = key[1:] == key[:-1]
            several[:-1] |= several[1:]
            rows = np.flatnonzero(several)
            if not len(rows):
                continue
            table = table.take(rows)
            word, n = table["word"].to_pylist(), table["n"].to_numpy()
            m, lo, hi, tail = (table[c].to_numpy() for c in ("m", "lo", "hi", "tail"))
            pieces = Pieces(word, lo, tail)
            longer = pieces.size + lo + tail > m
            number = np.cumsum(np.concatenate(([0], key[rows][1:] != key[rows][:-1])))
            one, other = one_edit_apart(pieces, number, longer, hi > m)
            if not len(one):
                continue
            # The other's place in the list decides ties within a list only roughly, so compare the words.
            order = np.lexsort((-n[other], one))
            one, other = one[order], other[order]
            at = np.flatnonzero(np.concatenate(([True], one[1:] != one[:-1])))
            counts = np.diff(np.append(at, len(one)))
            best = []
            for start, count in zip(at.tolist(), counts.tolist(), strict=True):
                top = n[other[start]]
                end = start + 1
                while end < start + count and n[other[end]] == top:
                    end += 1
                best.append(min(word[k] for k in other[start:end].tolist()))
            yield pa.record_batch(
                [pa.array([word[k] for k in one[at].tolist()]), pa.array(counts), pa.array(best), pa.array(n[other[at]])],
                ["word", "n_near", "near", "near_n"],
            )

    lists = sorted_lists(words, min_length).repartition("key").sortWithinPartitions("key", "word")
    partial = lists.mapInArrow(scan, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` ends. Forms must not lead back to a word."""
    known = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        # Each pass doubles how far every word has been followed.
        step = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = stored(known.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if known.where("moved").isEmpty():
            return known.select("word", "root")
        known = known.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Words of the texts with the more common spelling that each is a variant of.

    Returns ``(word, n, n_near, form, form_n, root)``: occurrences, how many
    other words are one inserted, deleted or replaced character away, the most
    frequent of these if it occurs at least ``factor`` times as often, and
    where following such forms ends (the word itself if it has none).

    Null and empty texts have no words, and repeated rows count each time.
    Only the text column is read. No texts give no rows.
    """
    words = stored(count_words(docs, text_col, min_length, min_count), "words")
    near = stored(near_words(words, min_length), "near-words")
    is_form = F.col("near_n") >= factor * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    joined = stored(joined, "variants")
    roots = follow_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
