"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcount.llm.work import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable. Nodes without links have no
    row. In each pass every node joins the neighbour whose hashed id is
    smallest, and links are redrawn between the joined nodes, until none is
    left. The hash makes the order random, so chains of rising ids also
    shrink by a constant factor a pass. Minima are combined before the
    shuffle, so a node linked to very many others is no burden to one task.
    """
    # The 64-bit hash of a long is one-to-one, so it can stand for the node.
    left = stored(
        links.where("a <> b").select(F.xxhash64(F.col("a").cast("long")).alias("a"), F.xxhash64(F.col("b").cast("long")).alias("b")).distinct(),
        "links",
    )
    nodes = links.where("a <> b").select(F.explode(F.array(F.col("a").cast("long"), F.col("b").cast("long"))).alias("node")).distinct()
    roots = stored(nodes.select("node", F.xxhash64("node").alias("root")), "roots")
    while left.limit(1).count():
        both = left.union(left.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.min("b").alias("to")).select(F.col("a").alias("old"), F.least("a", "to").alias("new")), "joined")
        left = stored(
            left.join(joined, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
            .join(joined, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
            .where("a <> b").distinct(),
            "links",
        )
        roots = stored(
            roots.join(joined, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root")),
            "roots",
        )
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")


def smallest_linked(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` places the smallest one that the pairs connect it with."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root
