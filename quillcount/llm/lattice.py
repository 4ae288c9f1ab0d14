"""Near-duplicate vectors by hashing to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.components import connected_components, smallest_linked
from quillcount.llm.work import stored, whole_groups
from quillcount.llm.words import U, mix
from quillcount.sources.corpus import read_table

#: Tables, eight-dimensional projections per table, neighbouring cells probed, and the width of a cell.
TABLES, BLOCKS, PROBES, WIDTH = 8, 2, 4, 0.27
#: Vectors of one cell that are compared in one place.
FULL = 256


def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest others."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


STEPS = shortest_vectors()


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even sum."""
    near = np.round(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of eight numbers."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def _point_key(points: np.ndarray, salt: int) -> np.ndarray:
    key = np.full(len(points), salt, U)
    for column in (points * 2).astype(np.int64).T:
        key = mix(key ^ column.astype(U))
    return key


def projections(size: int) -> np.ndarray:
    """Orthogonal random directions for every table, scaled to the cell width."""
    random = np.random.default_rng(8)
    out = []
    for _ in range(TABLES):
        need = 8 * BLOCKS
        parts = [np.linalg.qr(random.normal(size=(max(size, 8), max(size, 8))))[0][:size] for _ in range(-(-need // max(size, 8)))]
        out.append(np.concatenate(parts, axis=1)[:, :need])
    return np.stack(out) * np.sqrt(size) / (WIDTH * 8)


def lattice_cells(unit: np.ndarray) -> np.ndarray:
    """For each unit vector and table its own cell, then the neighbouring cells it comes closest to."""
    made = projections(unit.shape[1])
    cells = np.empty((len(unit), TABLES, 1 + PROBES), U)
    for table in range(TABLES):
        x = (unit @ made[table]).reshape(-1, BLOCKS, 8)
        points = [nearest_points(x[:, b]) for b in range(BLOCKS)]
        keys = [_point_key(p, 1000 * table + b) for b, p in enumerate(points)]
        own = keys[0]
        for key in keys[1:]:
            own = own + key
        cells[:, table, 0] = own
        # How much closer each step brings the vector; the best steps lead to the cells probed.
        gain = np.concatenate([(x[:, b] - points[b]) @ STEPS.T for b in range(BLOCKS)], axis=1)
        best = np.argpartition(-gain, PROBES, axis=1)[:, :PROBES]
        for probe in range(PROBES):
            block, step = best[:, probe] // len(STEPS), best[:, probe] % len(STEPS)
            for b in range(BLOCKS):
                mine = np.flatnonzero(block == b)
                moved = _point_key(points[b][mine] + STEPS[step[mine]], 1000 * table + b)
                cells[mine, table, 1 + probe] = own[mine] - keys[b][mine] + moved
    return cells


def usable(vector: str):
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_small_groups(rows: DataFrame, key: str, full: int = FULL) -> DataFrame:
    """Deal the members of each ``key`` into ``_group`` s of bounded size in which every pair meets once.

    A key with more than ``full`` members is cut into chunks by hashed id, and
    there is a group for every two chunks. ``_chunk`` tells the chunks apart
    and ``_same`` marks the groups of one chunk; two members are to be
    compared if ``_same`` or if their chunks differ.
    """
    large = rows.groupBy(F.col(key).alias("_large")).count().where(F.col("count") > full)
    large = large.select("_large", F.ceil(F.col("count") / full).cast("int").alias("_parts"))
    dealt = (
        rows.join(large, F.col(key) == F.col("_large"), "left")
        .withColumn("_parts", F.coalesce("_parts", F.lit(1)))
        .withColumn("_chunk", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    )
    return dealt.withColumn("_group", F.xxhash64(key, F.least("_chunk", "_other"), F.greatest("_chunk", "_other"))).withColumn(
        "_same", F.col("_chunk") == F.col("_other")
    ).drop("_large", "_parts", "_other")


def near_pairs(table: pa.Table, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of rows with one ``_group`` whose cosine is ``least`` or more, in double precision."""
    group, chunk = table.column("_group").to_numpy(), table.column("_chunk").to_numpy()
    same = table.column("_same").to_numpy()
    size = table.column("_size").to_numpy()
    home = table.column("home").to_numpy() if "home" in table.column_names else np.ones(len(group), bool)
    flat = table.column("vector").combine_chunks()
    starts = np.concatenate(([0], np.cumsum(size)))
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    norms = np.sqrt(np.add.reduceat(values**2, starts[:-1]))
    for width in np.unique(size):
        rows = np.flatnonzero(size == width)
        unit = values[(starts[rows, None] + np.arange(width)).ravel()].reshape(-1, width) / norms[rows, None]
        g, away = group[rows], 0
        left = np.arange(len(rows))
        while True:
            away += 1
            left = left[left + away < len(rows)]
            left = left[g[left] == g[left + away]]
            if not len(left):
                break
            a, b = rows[left], rows[left + away]
            meet = left[(same[a] | (chunk[a] != chunk[b])) & (home[a] | home[b])]
            for at in range(0, len(meet), 1 << 14):
                i = meet[at : at + (1 << 14)]
                close = i[np.einsum("ij,ij->i", unit[i], unit[i + away]) >= least]
                if len(close):
                    yield rows[close], rows[close + away]


def group_near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector.

    Vectors whose cosine is at least ``least`` are linked. Candidates share a
    cell: each vector is projected to several tables of E8 lattice points and
    looks into its own cell and the nearest neighbouring ones. Every link is
    verified in double precision. Linked vectors form components, and within
    a component all pairs are compared once more to count links, so no pair
    is counted twice and none is written out.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable and ``kept`` marks that vector. Equal vectors
    are searched once and count as linked. Vectors that are null, zero or
    have null or non-finite components link with nothing, and vectors of
    different length do not link. Rows that share an id are separate vectors.
    An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), usable(vector_col).alias("_ok"))
    rows = rows.withColumns({"_k1": F.xxhash64("vector"), "_k2": F.xxhash64(F.lit(7), "vector")})
    distinct = stored(
        rows.where("_ok and id is not null").groupBy("_k1", "_k2").agg(F.min(F.struct("id", "vector")).alias("_first"), F.count("*").alias("equal"))
        .select("_k1", "_k2", "_first.id", "_first.vector", "equal", F.size("_first.vector").alias("_size")),
        "distinct-vectors",
    )
    kind = vectors.schema[vector_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                size = batch.column(2).to_numpy()
                for width in np.unique(size):
                    part = batch.filter(pa.array(size == width))
                    unit = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                    cells = lattice_cells(unit / np.linalg.norm(unit, axis=1, keepdims=True)).reshape(len(unit), -1)
                    each = cells.shape[1]
                    again = part.take(pa.array(np.repeat(np.arange(len(unit)), each)))
                    home = np.tile(np.arange(each) % (1 + PROBES) == 0, len(unit))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells.ravel().view(np.int64)), pa.array(home), *again.columns], ["cell", "home", "id", "vector", "_size"]
                    )

    cells = distinct.select("id", "vector", "_size").mapInArrow(hashed, f"cell long, home boolean, id long, vector {kind}, _size int")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_group"):
            ids, place = np.unique(table.column("id").to_numpy(), return_inverse=True)
            root = smallest_linked(len(ids), ((place[a], place[b]) for a, b in near_pairs(table, least)))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "_group"):
            equal = table.column("equal").to_numpy()
            n = np.zeros(len(equal), np.int64)
            for a, b in near_pairs(table, least):
                np.add.at(n, a, equal[b])
                np.add.at(n, b, equal[a])
            yield pa.RecordBatch.from_arrays([table.column("id").combine_chunks(), pa.array(n)], ["id", "links"])

    together = lambda df: df.repartition("_group").sortWithinPartitions("_group")
    groups = stored(connected_components(together(in_small_groups(cells, "cell")).mapInArrow(links, "a long, b long")), "vector-groups")
    members = distinct.join(groups, F.col("id") == F.col("node")).drop("node")
    links_of = together(in_small_groups(members, "component").select("_group", "_chunk", "_same", "id", "vector", "_size", "equal"))
    links_of = links_of.mapInArrow(counted, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.drop("vector").join(links_of, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "_k1", "_k2", (F.coalesce("links", F.lit(0)) + F.col("equal") - 1).alias("_links"), F.coalesce("component", "id").alias("_component")
    )
    out = rows.drop("vector").join(found, ["_k1", "_k2"], "left")
    ok = F.col("_ok") & F.col("id").isNotNull()
    component = F.when(ok, F.col("_component")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id_col), F.when(ok, F.col("_links")).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding: how many others have a cosine of 0.9 or more with it, and the first of its group."""
    return group_near_vectors(read_table(spark, tables_dir, "embeddings"))
