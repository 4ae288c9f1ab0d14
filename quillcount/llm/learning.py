"""Train small numpy networks on all labelled rows, however many there are.

The rows are dealt to shards. In every pass each shard improves its own copy
of the network, and the changes are averaged, so no task holds more than one
batch of rows and the network.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one shard, about, and the most shards that there are.
SHARD_ROWS, MOST_SHARDS = 4096, 256
#: Weights that travel together.
BLOCK = 1 << 14
FACTORS = np.geomspace(0.05, 3.0, 60)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class Adam:
    """Adam steps on a list of arrays, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.first = [np.zeros_like(w) for w in weights]
        self.second = [np.zeros_like(w) for w in weights]

    def update(self, slopes: list[np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for w, g, m, v in zip(self.weights, slopes, self.first, self.second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= scale * m / (np.sqrt(v) + 1e-8)


def label_of_each_id(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> tuple[DataFrame, dict[int, int]]:
    """``(id, label)`` of all labelled rows, and how many ids have each label.

    Rows without id or label are left out; an id with several labels keeps
    the larger one.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.max(label_col).cast("int").alias("label"))
    return known, {r.label: r["count"] for r in known.groupBy("label").count().collect()}


def one_for_each_id(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``rows(id, ...)`` without the id, one row for each, however often they repeat.

    With ``known(id, label)`` only those that have a label, and the label
    too. The rows already lie by id then, so they are not moved again.
    """
    values = [c for c in rows.columns if c != "id"]
    once = rows.groupBy("id").agg(F.min(F.struct(*values)).alias("row"))
    if known is None:
        return once.select("row.*")
    return once.join(known.select(F.col("id").cast("string"), "label"), "id").select("label", "row.*")


def in_shards(rows: DataFrame, counts: dict[int, int], held: int) -> DataFrame:
    """``rows(label, input, ...)`` in shards and a fixed random order, each with its ``weight`` and whether it is ``held`` back.

    Both labels weigh the same in all. One row in ``held`` is held back.
    """
    total = sum(counts.values())
    weight = F.lit(1.0)
    if len(counts) == 2:
        weight = F.when(F.col("label") == 1, total / 2 / counts[1]).otherwise(total / 2 / counts[0])
    shards = min(MOST_SHARDS, total // SHARD_ROWS + 1)
    draw = F.xxhash64("input", "label")
    dealt = rows.withColumns({"draw": draw, "weight": weight, "held": F.pmod(F.xxhash64(draw, F.lit("held")), F.lit(held)) == 0})
    return dealt.repartition(shards, "draw").sortWithinPartitions("draw").drop("draw").checkpoint()


def _flat(weights: list[np.ndarray]) -> np.ndarray:
    flat = np.concatenate([w.ravel() for w in weights]).astype(np.float32)
    return np.pad(flat, (0, -len(flat) % BLOCK)).reshape(-1, BLOCK)


def _groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Inputs, labels and weights of ``rows`` rows at a time; fewer if they are long."""
    for batch in batches:
        sizes = np.cumsum([0, *(len(x.as_buffer()) for x in batch.column("input"))])
        at = 0
        while at < batch.num_rows:
            upto = min(at + rows, max(at + 1, int(np.searchsorted(sizes, sizes[at] + (1 << 20), "right")) - 1))
            part = batch.slice(at, upto - at)
            yield part.column("input").to_pylist(), part.column("label").to_numpy().astype(np.float32), part.column("weight").to_numpy().astype(np.float32)
            at = upto


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of every weight over the shards that changed it."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, change in zip(batch.column("block").to_pylist(), batch.column("change").to_pylist(), strict=True):
            total, times = sums.setdefault(block, (np.zeros(BLOCK), np.zeros(BLOCK)))
            mine = np.frombuffer(change, np.float32)
            total += mine
            times += mine != 0
    for block, (total, times) in sums.items():
        mean = (total / np.maximum(times, 1)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([block], pa.int32()), pa.array([mean.tobytes()], pa.binary())], ["shard", "block", "change"])


def train(network, rows: DataFrame, rate: float, passes: int, group: int) -> None:
    """Improve ``network`` on all ``rows`` (see ``in_shards``) that are not held back.

    The network has a list of ``weights`` and gives the ``slopes`` of its
    mean error on some rows.
    """
    schema = "shard int, block int, change binary"
    learnt = rows.where("not held").select("input", "label", "weight")
    for _ in range(passes):
        start = rows.sparkSession.sparkContext.broadcast(network)

        def improve(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own = copy.deepcopy(start.value)
            steps = Adam(own.weights, rate)
            for inputs, labels, weights in _groups(batches, group):
                steps.update(own.slopes(inputs, labels, weights))
            if steps.step:
                change = _flat(own.weights) - _flat(start.value.weights)
                shard = np.full(len(change), TaskContext.get().partitionId(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(np.arange(len(change), dtype=np.int32)), pa.array([x.tobytes() for x in change], pa.binary())], ["shard", "block", "change"]
                )

        whole = np.zeros_like(_flat(network.weights))
        # A small network has few blocks, and no more tasks than those.
        changes = learnt.mapInArrow(improve, schema).repartitionById(len(whole), "block")
        changes = changes.sortWithinPartitions("block", "shard").mapInArrow(_averaged, schema)
        # As many rows as the network has blocks of weights.
        for row in changes.collect():
            whole[row.block] = np.frombuffer(row.change, np.float32)
        at, whole = 0, whole.ravel()
        for w in network.weights:
            w += whole[at : at + w.size].reshape(w.shape)
            at += w.size


def calibrate(network, rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Fit the network's ``factor`` and ``shift`` to all rows held back; returns those rows with their ``score``.

    The factor on the log-odds makes the held-back labels most likely. The
    shift suits the share of label 1 among all labelled rows.
    """
    model = rows.sparkSession.sparkContext.broadcast(network)
    others = [f for f in rows.schema.fields if f.name not in ("input", "held")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others) + ", logit double"

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.asarray(model.value.logits_of(inputs), np.float64) for inputs, _, _ in _groups(iter([batch]), 512)]
            logits = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(logits)], [*(f.name for f in others), "logit"])

    judged = rows.where("held").mapInArrow(judge, schema).checkpoint()
    wrong = F.when(F.col("label") == 1, -F.col("logit")).otherwise(F.col("logit"))
    loss = lambda f: F.sum(F.col("weight") * F.log1p(F.exp(F.least(F.greatest(wrong * float(f), F.lit(-40.0)), F.lit(40.0)))))
    losses = judged.agg(*[loss(f).alias(f"f{k}") for k, f in enumerate(FACTORS)]).first()
    if losses[0] is not None:
        network.factor = float(FACTORS[int(np.argmin(losses))])
    # Both labels weigh the same in training.
    network.shift = float(np.log(counts[1] / counts[0])) if len(counts) == 2 else 0.0
    return judged.withColumn("score", 1 / (1 + F.exp(-(F.col("logit") * network.factor + network.shift))))


def prior_shift(prior: float, labels: np.ndarray) -> float:
    """What to add to the log-odds learnt on a sample to suit the share of label 1 among all rows."""
    seen = (labels.sum() + 0.5) / (len(labels) + 1.0)
    return float(np.log(prior / (1 - prior)) - np.log(seen / (1 - seen)))


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The factor on the log-odds that makes held-back labels most likely."""
    if not len(labels):
        return 1.0
    factors = np.geomspace(0.05, 3.0, 60)
    signs = np.where(labels > 0, 1.0, -1.0)
    loss = [np.logaddexp(0, -np.clip(signs * logits * f, -40, 40)).mean() for f in factors]
    return float(factors[int(np.argmin(loss))])
