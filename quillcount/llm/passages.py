"""Remove passages that an earlier document already holds, however they are placed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.work import id_or_last, keeps_underscored, stored, text_slices
from quillcount.llm.words import U, hash_windows, hash_words, mix
from quillcount.sources.corpus import read_table

SKETCH_ROWS = 2
SLICE_BITS = 20
#: Counted words a sketch piece holds before it is handed on.
PIECE = 1 << 21


def _sample_size(window: int) -> int:
    """How many neighbouring samples of a window compete to stand for it; a power of two."""
    return 1 << (max(1, window * 2 // 3).bit_length() - 1)


def window_marks(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The start of every window that lies in one text, and the mark it is counted under.

    The mark is the smallest hash among the shorter word runs inside the
    window. Equal windows have equal marks, so a mark is counted at least as
    often as any window that bears it; neighbouring windows mostly share one,
    so there are far fewer marks to count than windows.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = len(words) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U)
    size = _sample_size(window)
    low = hash_windows(words, window - size + 1)
    step = 1
    while step < size:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    starts = np.flatnonzero(text[:n] == text[window - 1 :])
    return starts, low[starts]


class Sketch:
    """Which counters of a count-min sketch stand at two or more, in packed bits."""

    def __init__(self, bits: int, slices: dict[int, bytes]):
        self.bits = bits
        self.rows = np.zeros((SKETCH_ROWS, 1 << (bits - 3)), np.uint8)
        flat, width = self.rows.reshape(-1), 1 << (min(bits, SLICE_BITS) - 3)
        for at, packed in slices.items():
            flat[at * width : (at + 1) * width] = np.frombuffer(packed, np.uint8)

    def repeated(self, marks: np.ndarray) -> np.ndarray:
        """Whether each mark's estimated count is at least two; never false if its true count is."""
        found = np.ones(len(marks), bool)
        for row in range(SKETCH_ROWS):
            cell = cells(marks, row, self.bits)
            found &= (self.rows[row][cell >> U(3)] << (cell & U(7)).astype(np.uint8)) & 128 != 0
        return found


def cells(marks: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(marks, 101 + row) >> U(64 - bits)


def _sketch_pieces(batches: Iterator[pa.RecordBatch], window: int, bits: int) -> Iterator[pa.RecordBatch]:
    """The sketch of one partition: per slice of a row, the counters raised, those at two or more listed twice."""
    width = min(bits, SLICE_BITS)

    def pieces(marks: np.ndarray) -> pa.RecordBatch:
        at, parts = [], []
        for row in range(SKETCH_ROWS):
            cell = np.sort(cells(marks, row, bits))
            cell = cell[np.concatenate(([True] * min(2, len(cell)), cell[2:] != cell[:-2]))]
            part = (cell >> U(width)).astype(np.int64)
            low = (cell & U((1 << width) - 1)).astype(np.uint32)
            cuts = np.flatnonzero(np.diff(part)) + 1
            for k, values in zip(part[np.concatenate(([0], cuts))] if len(part) else [], np.split(low, cuts), strict=True if len(part) else False):
                at.append(int(k) + (row << (bits - width)))
                parts.append(values.tobytes())
        return pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(parts, pa.binary())], ["slice", "cells"])

    held, count = [], 0
    for batch in batches:
        for _, texts in text_slices(batch):
            words, first = hash_words(texts)
            starts, marks = window_marks(words, first, window)
            if not len(marks):
                continue
            # A text counts a mark once for each unbroken run of windows that bear it.
            new = np.concatenate(([True], (marks[1:] != marks[:-1]) | (starts[1:] != starts[:-1] + 1)))
            held.append(marks[new])
            count += int(new.sum())
            if count >= PIECE:
                yield pieces(np.concatenate(held))
                held, count = [], 0
    if held:
        yield pieces(np.concatenate(held))


def _merged_pieces(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Add up the pieces of each slice; counters stop at two."""
    width = 1 << min(bits, SLICE_BITS)
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            count = sums.setdefault(at, np.zeros(width, np.uint8))
            cell = np.frombuffer(packed, np.uint32)
            again = np.concatenate(([False], cell[1:] == cell[:-1]))
            count[cell[~again]] += 1
            count[cell[again]] += 1
            count[cell] = np.minimum(count[cell], 2)
    for at, count in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(count >= 2).tobytes()], pa.binary())], ["slice", "cells"])


def count_windows(docs: DataFrame, window: int, max_bits: int) -> Sketch:
    """Count-min sketch of the windows of all texts: one per partition, merged slice by slice.

    Each row gets about eight counters per expected mark, but never more than
    ``2**max_bits``. Beyond that size it marks more windows as repeated than
    are, which costs time and changes no result.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(max_bits, max(16, int(chars / 10).bit_length()))
    schema = "slice int, cells binary"
    parts = docs.select("text").mapInArrow(lambda b: _sketch_pieces(b, window, bits), schema)
    merged = parts.repartition("slice").mapInArrow(lambda b: _merged_pieces(b, bits), schema)
    return Sketch(bits, {row.slice: bytes(row.cells) for row in merged.toLocalIterator()})


def _candidates(batches: Iterator[pa.RecordBatch], window: int, sketch: Sketch) -> Iterator[pa.RecordBatch]:
    """The windows of each text that may occur more than once, with the columns ``_id`` and ``_row`` of the text."""
    for batch in batches:
        for part, block in text_slices(batch):
            words, first = hash_words(block)
            starts, marks = window_marks(words, first, window)
            starts = starts[sketch.repeated(marks)]
            text = np.searchsorted(first, starts, "right") - 1
            owner = [part.column(c).to_numpy(zero_copy_only=False)[text] for c in (0, 1)]
            keys = [hash_windows(words, window, which)[starts].view(np.int64) for which in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*keys, *owner)], ["k1", "k2", "_id", "_row"])


def own_windows(texts: DataFrame, shared: DataFrame, window: int, sketch: Broadcast) -> DataFrame:
    """``(_id, _row, _own)``: the repeated windows that each of ``texts(_id, _row, text)`` keeps, as no smaller id has them.

    ``_row`` is 0, but tells texts apart under the ids in ``shared``; if there
    are none, the result goes without it. Under a shared id a text gets only
    windows that it holds itself, so no list outgrows its text, however many
    texts have the id.
    """
    found = lambda rows: rows.mapInArrow(lambda b: _candidates(b, window, sketch.value), "k1 long, k2 long, _id long, _row long")
    first = found(texts).groupBy("k1", "k2").agg(F.min("_id").alias("_id"))
    if not shared.limit(1).count():
        return first.groupBy("_id").agg(F.collect_list("k1").alias("_own"))
    first = stored(first, "first-holders")
    held = found(texts.where("_row <> 0")).join(first.join(shared, "_id", "left_semi"), ["k1", "k2", "_id"])
    alone = first.join(shared, "_id", "left_anti").select("_id", F.lit(0).cast("long").alias("_row"), "k1")
    return alone.union(held.select("_id", "_row", "k1").distinct()).groupBy("_id", "_row").agg(F.collect_list("k1").alias("_own"))


def with_row_keys(rows: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``_row``, and the ids ``_id`` that stand with different texts; only there ``_row`` is not 0."""
    texts = rows.select("_id", F.xxhash64(text_col).alias("_row")).groupBy("_id").agg(F.min("_row").alias("low"), F.max("_row").alias("high"))
    shared = stored(texts.where("low <> high").select("_id"), "shared-ids")
    marked = rows.join(shared.withColumn("_shared", F.lit(True)), "_id", "left")
    return marked.withColumn("_row", F.when(F.col("_shared"), F.xxhash64(text_col)).otherwise(F.lit(0))).drop("_shared"), shared


@keeps_underscored
def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_bits: int = 30, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    A window is ``window`` consecutive words (runs without ASCII white space)
    of one text; all windows are judged on the texts as they come. A count-min
    sketch first tells which windows may occur more than once. Only those are
    grouped, exactly, on 128-bit keys, which gives each its first document;
    the other documents drop it. The answer goes back by text, one entry for
    each distinct window it holds, so neither a passage held by very many
    documents nor an id that very many rows share makes a large group.

    ``text_col`` becomes the kept words joined by one space, and ``n_words``
    and ``n_removed`` are added (columns of these names are replaced). Null
    and empty texts become ``''``, texts shorter than a window keep all
    words, and rows that share an id count as one document. A null id comes
    last. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    rows, shared = with_row_keys(docs.select(*names, id_or_last(id_col).alias("_id")), text_col)
    texts = rows.select("_id", "_row", F.col(text_col).alias("text"))
    sketch = spark.sparkContext.broadcast(count_windows(docs.select(F.col(text_col).alias("text")), window, max_bits))
    owned = own_windows(texts, shared, window, sketch)

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def cleaned(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, own in columns:
            out = []
            for part, block in text_slices(pa.RecordBatch.from_arrays([text, own], ["text", "own"])):
                words, first = hash_words(block)
                starts, marks = window_marks(words, first, window)
                starts = starts[sketch.value.repeated(marks)]
                lists = part.column(1)
                held = lists.flatten().to_numpy(zero_copy_only=False).view(U)
                sizes = np.asarray(lists.value_lengths().fill_null(0))
                # A text's number goes into the key, so that it only meets its own list.
                of = mix(np.repeat(np.arange(len(block), dtype=U), sizes), 5)
                keys = hash_windows(words, window)[starts] ^ mix((np.searchsorted(first, starts, "right") - 1).astype(U), 5)
                drop = starts[~np.isin(keys, held ^ of)]
                steps = np.zeros(len(words) + 1, np.int32)
                np.add.at(steps, drop, 1)
                np.add.at(steps, np.minimum(drop + window, len(words)), -1)
                gone = np.cumsum(steps[:-1]) > 0
                removed = np.concatenate(([0], np.cumsum(gone)))[first]
                for k, body in enumerate(block):
                    kept = body.split()
                    n, cut = len(kept), int(removed[k + 1] - removed[k])
                    if cut:
                        kept = [w for w, g in zip(kept, gone[first[k] : first[k + 1]].tolist(), strict=True) if not g]
                    out.append((b" ".join(kept), n, cut))
            kept, n, cut = zip(*out, strict=True) if out else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(cut, pa.int64())], ["text", "n_words", "n_removed"]
            )

    rows = rows.join(owned.hint("shuffle_hash"), [c for c in ("_id", "_row") if c in owned.columns], "left")
    rows = rows.withColumn("_clean", cleaned(text_col, "_own"))
    return rows.select(
        *[(F.col("_clean.text").alias(c) if c == text_col else F.col(c)) for c in names], "_clean.n_words", "_clean.n_removed"
    )


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those in passages of 50 words that an earlier document holds, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
