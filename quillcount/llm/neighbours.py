"""Approximate nearest neighbours: a neighbour graph built by NN-descent, searched greedily."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcount.llm.lattice import usable
from quillcount.llm.work import stored, whole_groups
from quillcount.sources.corpus import read_table

#: Neighbours a node keeps, neighbours of each kind that meet in a pass, and passes at most.
DEGREE, SAMPLE, PASSES = 32, 10, 6
#: Nodes in one part of the graph, and queries that search a part together.
PART, QUERIES = 60_000, 400
#: Best nodes a search keeps, and how many of them it expands at once.
BEAM, STEP = 320, 8


def _top(rows: DataFrame, by: str, order, n: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def introduce(meetings: DataFrame, best: int) -> DataFrame:
    """Score the members of each meeting with one another: ``(node, other, score)``, the ``best`` for each member.

    ``meetings(at, id, vector, new)`` has small groups ``at``. Pairs of which
    neither member is new there have met before and are left out.
    """

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "at"):
            at, ids, new = (table.column(c).to_numpy() for c in ("at", "id", "new"))
            vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float16).reshape(len(at), -1).astype(np.float32)
            out = []
            bounds = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1, [len(at)]))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                score = vectors[a:b] @ vectors[a:b].T
                score[~(new[a:b, None] | new[None, a:b]) | (ids[a:b, None] == ids[None, a:b])] = -np.inf
                n = min(best, b - a - 1)
                other = np.argpartition(-score, n - 1, axis=1)[:, :n]
                row = np.repeat(np.arange(b - a), n)
                found = score[row, other.ravel()]
                fine = found > -np.inf
                out.append((ids[a:b][row[fine]], ids[a:b][other.ravel()[fine]], found[fine]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["node", "other", "score"])

    ordered = meetings.select("at", "id", "vector", "new").repartition("at").sortWithinPartitions("at")
    return ordered.mapInArrow(met, "node long, other long, score float")


def neighbour_graph(points: DataFrame) -> DataFrame:
    """``(node, other, score)``: about the ``DEGREE`` nearest others of each of ``points(part, id, vector)``.

    Nodes first meet in random groups. In each pass the neighbours of a node,
    and the nodes that have it as neighbour, meet at that node, so neighbours
    of neighbours find each other; all keep their best. Only pairs with a new
    neighbour meet again, and passes end when few neighbours change.
    """
    n, parts = points.agg(F.count("*"), F.count_distinct("part")).first()
    # Groups lie within a part, so a part's size sets how many it has.
    groups = max(1, n // max(1, parts) // 40)
    group = lambda k: F.xxhash64("part", F.lit(k), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(groups)))
    first = points.select("id", "vector", F.lit(True).alias("new"), F.explode(F.array(*[group(k) for k in range(2)])).alias("at"))
    graph = introduce(first, DEGREE // 2).groupBy("node", "other").agg(F.max("score").alias("score"))
    graph = stored(_top(graph, "node", [F.desc("score"), "other"], DEGREE).withColumn("new", F.lit(True)), "graph")
    for turn in range(PASSES):
        draw = F.xxhash64("node", "other", F.lit(turn))
        both = graph.select(F.col("node").alias("at"), F.col("other").alias("id"), "new", draw.alias("_draw")).union(
            graph.select(F.col("other").alias("at"), F.col("node").alias("id"), "new", draw.alias("_draw"))
        )
        kind = both.withColumn("_kind", F.xxhash64("at", "new"))
        chosen = _top(kind, "_kind", ["_draw"], 2 * SAMPLE).groupBy("at", "id").agg(F.max("new").alias("new"))
        meetings = chosen.join(points.select("id", "vector"), "id")
        found = introduce(meetings, 8).withColumn("new", F.lit(True))
        merged = graph.withColumn("new", F.lit(False)).unionByName(found).groupBy("node", "other").agg(
            F.max("score").alias("score"), F.min("new").alias("new")
        )
        graph = stored(_top(merged, "node", [F.desc("score"), "other"], DEGREE), "graph")
        if graph.where("new").count() < 0.02 * n * DEGREE:
            break
    return graph.drop("new")


def greedy_search(vectors: np.ndarray, near: np.ndarray, queries: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph from ``start`` towards each query; the best nodes found and their scores.

    ``near`` has each node's neighbours, -1 where it has fewer. A step looks
    at the neighbours of the best nodes not yet expanded, until all nodes in
    the beam are.
    """
    m, n = len(queries), len(vectors)
    seen = np.zeros((m, n), bool)
    beam, score = np.full((m, BEAM), -1), np.full((m, BEAM), -np.inf, np.float32)
    open_ = np.zeros((m, BEAM), bool)
    row, node = np.repeat(np.arange(m), start.shape[1]), start.ravel()
    while True:
        fresh = (node >= 0) & ~seen[row, np.maximum(node, 0)]
        both = np.unique(row[fresh] * n + node[fresh])
        row, node = both // n, both % n
        if len(row):
            seen[row, node] = True
            found = np.concatenate([
                np.einsum("ij,ij->i", queries[row[k : k + 65536]], vectors[node[k : k + 65536]]) for k in range(0, len(row), 65536)
            ])
            place = np.arange(len(row)) - np.searchsorted(row, row)
            wide = int(place.max()) + 1
            more, more_score = np.full((m, wide), -1), np.full((m, wide), -np.inf, np.float32)
            more[row, place], more_score[row, place] = node, found
            all_scores = np.concatenate((score, more_score), axis=1)
            best = np.argpartition(-all_scores, BEAM - 1, axis=1)[:, :BEAM]
            score = np.take_along_axis(all_scores, best, 1)
            beam = np.take_along_axis(np.concatenate((beam, more), axis=1), best, 1)
            open_ = np.take_along_axis(np.concatenate((open_, more >= 0), axis=1), best, 1)
        if not open_.any():
            return beam, score
        waiting = np.where(open_, score, -np.inf)
        next_ = np.argpartition(-waiting, STEP - 1, axis=1)[:, :STEP]
        fine = np.take_along_axis(open_, next_, 1)
        np.put_along_axis(open_, next_, False, 1)
        node = np.where(fine[:, :, None], near[np.take_along_axis(beam, next_, 1)], -1).reshape(m, -1)
        row, node = np.repeat(np.arange(m), node.shape[1]), node.ravel()


def search_length(vectors: DataFrame, asked: DataFrame, size: int, n: int, longest: float, k: int) -> DataFrame:
    """The ``k`` best of the ``n`` distinct ``vectors(id, full)`` for each of ``asked(id, full)``, all of ``size`` components.

    ``longest`` is the largest sum of squares. One more coordinate makes all
    vectors equally long, which turns the largest inner product into the
    nearest neighbour for the graph.
    """
    parts = max(1, -(-n // PART))

    def lengthened(full: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, longest - (full**2).sum(1)))
        return np.concatenate((full, rest[:, None]), axis=1) / np.sqrt(longest)

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        full = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
        return pa.array([x.tobytes() for x in lengthened(full).astype(np.float16)], pa.binary())

    points = stored(
        vectors.select("id", "full", packed("full").alias("vector"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")),
        "points",
    )
    graph = neighbour_graph(points)
    edges = graph.union(graph.select("other", "node", "score")).groupBy("node", "other").agg(F.max("score").alias("score"))
    near = _top(edges, "node", [F.desc("score"), "other"], DEGREE * 3 // 2).groupBy("node").agg(F.collect_list("other").alias("near"))
    nodes = points.join(near, F.col("id") == F.col("node"), "left").select("part", "id", "full", F.coalesce("near", F.array().cast("array<long>")).alias("near"))

    blocks = max(1, -(-asked.count() // QUERIES))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    wanted = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).select("block", every(parts).alias("part"), "id", "full", F.lit(None).cast("array<long>").alias("near"))
    meeting = nodes.select(every(blocks).alias("block"), "part", "id", "full", "near").unionByName(wanted)
    meeting = meeting.withColumn("at", F.col("block").cast("long") * parts + F.col("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in groups(batches):
            is_query = np.asarray(table.column("near").combine_chunks().is_null())
            ids = table.column("id").to_numpy()
            full = table.column("full").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), size)
            q, own = np.flatnonzero(is_query), np.flatnonzero(~is_query)
            if not len(q) or not len(own):
                continue
            own = own[np.argsort(ids[own])]
            known = ids[own]
            lists = table.column("near").combine_chunks().take(pa.array(own))
            counts, flat = np.asarray(lists.value_lengths()), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            links = np.full((len(own), max(1, counts.max(initial=1))), -1)
            of = np.repeat(np.arange(len(own)), counts)
            links[of, np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)] = np.searchsorted(known, flat)
            spread = np.random.default_rng(4).integers(0, len(own), (len(q), 24))
            self_at = np.minimum(np.searchsorted(known, ids[q]), len(own) - 1)
            is_self = known[self_at] == ids[q]
            start = np.concatenate((np.where(is_self, self_at, -1)[:, None], spread), axis=1)
            aimed = np.concatenate((full[q], np.zeros((len(q), 1))), axis=1).astype(np.float32)
            beam, _ = greedy_search(lengthened(full[own]).astype(np.float32), links, aimed, start)
            out = []
            for row in range(len(q)):
                found = beam[row][beam[row] >= 0]
                score = np.array([np.dot(full[q[row]], v) for v in full[own[found]]])
                best = np.lexsort((known[found], -score))[:k]
                out.append((np.full(len(best), ids[q[row]]), known[found][best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        for table in whole_groups(batches, "at"):
            at = table.column("at").to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1, [len(at)]))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                yield int(at[a]), table.slice(a, b - a)

    return meeting.repartition("at").sortWithinPartitions("at").mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest found for each query: ``(query_id, rank, vec_id, score)``.

    Nearness is the largest inner product, reported in double precision; equal
    scores go to the smaller id. ``queries`` are rows like ``vectors``, and a
    vector with a query's id is not among its results.

    Equal vectors share one node of the graph, so that any number of them can
    tie and the smallest ids still win. Vectors are dealt into parts of about
    ``PART`` nodes with a graph each. Blocks of queries search every part, from
    the query's own node where it has one and from others spread over the
    part, and the best of all parts remain.

    Vectors that are null, zero or have null or non-finite components take no
    part. Those of another length than a query's cannot be compared with it,
    so each length is searched by itself. Of rows that share an id one is
    kept. No vectors or no queries give no rows.
    """
    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("full"))
        return rows.where(F.col("id").isNotNull() & usable("full")).groupBy("id").agg(F.min("full").alias("full"))

    # A query wants at most k others, so more than k + 1 equal vectors are never looked at.
    first = _top(clean(vectors), "full", ["id"], k + 1)
    distinct = stored(first.groupBy("full").agg(F.min("id").alias("id"), F.collect_list("id").alias("equal")), "distinct-vectors")
    asked = stored(clean(queries), "queries")
    norm = F.aggregate("full", F.lit(0.0), lambda s, x: s + x * x)
    found = None
    for length in distinct.groupBy(F.size("full").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).collect():
        of_length = F.size("full") == length.size
        part = search_length(distinct.where(of_length).select("id", "full"), asked.where(of_length), *length, k + 1)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    each = found.join(distinct.select(F.col("id").alias("vec_id"), "equal"), "vec_id").select("query_id", "score", F.explode("equal").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = each.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
