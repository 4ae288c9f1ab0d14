"""Near-duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.components import connected_components, smallest_linked
from quillcount.llm.work import id_or_last, stored, whole_groups
from quillcount.sources.corpus import read_table

U = np.uint64
#: A node of the index covers this many nodes of the level below.
FANOUT = 8
#: Fingerprints that may share a bucket before it is split by further bits.
FULL = 2000
SPLITS = 4


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a text: each bit is set if over half of its word shingles' hashes have it.

    A-Z count as a-z. A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), U)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.uint16)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(U)[0])


def fingerprints(text: Column | str, shingle: int) -> Column:
    """:func:`fingerprint` of a text column, as a signed long; null texts give 0."""

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in column.cast(pa.large_binary())]
        return pa.array(np.array(found, U).view(np.int64))

    return of(text)


def _bit_masks(distance: int) -> list[list[int]]:
    """Masks per split: fingerprints within ``distance`` agree on all bits of one of the parts.

    Entry ``n`` has the masks after ``n + 1`` splits; those that come from one
    mask of the entry before stand together.
    """
    levels, last = [], [0]
    for _ in range(SPLITS):
        now = []
        for mask in last:
            free = [b for b in range(64) if not mask >> b & 1]
            now += [mask | sum(1 << b for b in free[part :: distance + 1]) for part in range(distance + 1)]
        levels.append(now)
        last = now
        if len(now) > 1000:
            break
    return levels


def gray_rank(value: Column) -> Column:
    """The place of a bit pattern in Gray order, where neighbours differ in one bit."""
    for step in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, step))
    return value


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold what their members share.

    A node knows the bits on which all its members agree. Going down, a
    search adds up the bits in which it differs from what each node shares
    beyond its parent, and leaves a whole group once the sum is too large.
    """

    def __init__(self, values: np.ndarray, buckets: np.ndarray):
        self.values, self.buckets = values, buckets
        every, some, low, high = values, values, buckets, buckets
        levels = []
        while len(every) > FANOUT:
            starts = np.arange(0, len(every), FANOUT)
            every, some = np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            levels.append([every, ~(every ^ some), low, high])
        self.levels = levels[::-1]

    def pairs(self, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in one bucket that differ in at most ``distance`` bits, each pair once."""
        n = len(self.values)
        for at in range(0, n, 2048):
            query = np.arange(at, min(at + 2048, n))
            sizes = [len(x[0]) for x in self.levels] + [n]
            first = np.arange(sizes[0])
            who, node = np.repeat(query, len(first)), np.tile(first, len(query))
            apart, parent = np.zeros(len(who), np.int64), None
            for depth, (shared, mask, low, high) in enumerate(self.levels):
                own = mask[node] if parent is None else mask[node] & ~parent
                apart = apart + np.bitwise_count((self.values[who] ^ shared[node]) & own)
                width = FANOUT ** (len(self.levels) - depth)
                bucket = self.buckets[who]
                stay = (apart <= distance) & (low[node] <= bucket) & (high[node] >= bucket) & ((node + 1) * width > who)
                who, node, apart = who[stay], node[stay], apart[stay]
                children = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                exists = children < sizes[depth + 1]
                parent = np.repeat(mask[node], FANOUT)[exists]
                who, apart, node = np.repeat(who, FANOUT)[exists], np.repeat(apart, FANOUT)[exists], children[exists]
            stay = (node > who) & (self.buckets[node] == self.buckets[who])
            who, node = who[stay], node[stay]
            close = np.bitwise_count(self.values[who] ^ self.values[node]) <= distance
            yield who[close], node[close]


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the ids of all fingerprints within ``distance`` bits.

    ``prints(fp, id)`` has each fingerprint once. Fingerprints this close
    agree on all bits of one of ``distance + 1`` parts, so they meet in a
    bucket of one part. Buckets with very many members are split by parts of
    the remaining bits, as often as needed; each is then searched through its
    Gray-order index. Only as many links come out as connect the groups.
    """
    levels = _bit_masks(distance)

    def spread(rows: DataFrame, depth: int) -> DataFrame:
        masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in levels[depth]])
        parts = F.sequence(F.col("part") * (distance + 1), F.col("part") * (distance + 1) + distance)
        rows = rows.select("fp", "id", F.explode(parts).alias("part"))
        return rows.withColumn("bucket", F.xxhash64("part", F.col("fp").bitwiseAND(F.get(masks, F.col("part")))))

    rows, ready = spread(prints.select("fp", "id", F.lit(0).alias("part")), 0), None
    for depth in range(1, len(levels)):
        full = stored(rows.groupBy("bucket").count().where(F.col("count") > FULL).select("bucket"), "full")
        if not full.limit(1).count():
            break
        done = rows.join(full, "bucket", "left_anti").select("fp", "id", "bucket")
        ready = done if ready is None else ready.union(done)
        rows = spread(rows.join(full, "bucket", "left_semi"), depth)
    rows = rows.select("fp", "id", "bucket")
    ready = rows if ready is None else ready.union(rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            fp, ids, bucket = (table.column(c).to_numpy() for c in ("fp", "id", "bucket"))
            root = smallest_linked(len(fp), GrayIndex(fp.view(U), bucket).pairs(distance))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    ordered = ready.withColumn("gray", gray_rank(F.col("fp"))).repartition("bucket").sortWithinPartitions("bucket", "gray")
    return ordered.drop("gray").mapInArrow(search, "a long, b long")


def group_near_copies(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document; near copies share a component.

    Two documents are linked if their fingerprints (see :func:`fingerprint`)
    differ in at most ``distance`` bits, and ``component_id`` is the smallest
    id reachable over links. Documents of one fingerprint are one entry in the
    search, so exact copies cost nothing there. Null and empty texts have
    fingerprint 0 and link like others. Rows that share an id keep their own
    fingerprints and groups; a null id counts as the largest id. An empty table gives an
    empty result.
    """
    marked = stored(docs.select(id_or_last(id_col).alias(id_col), fingerprints(F.col(text_col), shingle).alias("fp")), "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    # Links run between fingerprints, since different ones may have the same first id.
    groups = connected_components(near_fingerprints(prints.select("fp", F.col("fp").alias("id")), distance))
    nodes = prints.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("group"))
    of = nodes.join(nodes.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fp", "component_id")
    return marked.join(of, "fp").select(id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint over three-word shingles and the first document of its group."""
    return group_near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
