"""Score texts for quality from random-indexing word vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.learning import Adam, calibrate, in_shards, label_of_each_id, one_for_each_id, prior_shift, sigmoid, temperature, train
from quillcount.llm.work import text_slices
from quillcount.llm.words import BY_KIND, U, hash_words
from quillcount.sources.corpus import read_table

#: Word slots, vector length, and how many places of its index vector a word sets.
WORDS, SIZE, PLACES, REACH = 1 << 14, 32, 2, 2
#: Word vectors that travel together.
BLOCK = 256
PASSES, RATE, GROUP = 30, 0.005, 128


def _slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, first = hash_words(texts, BY_KIND)
    return (words >> U(50)).astype(np.int64), first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each word slot the places its index vector sets, and their signs."""
    random = np.random.default_rng(11)
    return random.integers(0, SIZE, (WORDS, PLACES)), random.choice(np.array([-1.0, 1.0], np.float32), (WORDS, PLACES))


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's word vectors: the sum of the index vectors around each word."""
    places, signs = _index_vectors()
    sums = np.zeros(WORDS * SIZE, np.float32)
    for batch in batches:
        for _, texts in text_slices(batch):
            slots, first = _slots(texts)
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            for away in range(REACH + 1):
                near = text[: len(text) - away] == text[away:]
                left, right = slots[: len(slots) - away][near], slots[away:][near]
                for word, other in ((left, right), (right, left)):
                    for k in range(PLACES):
                        np.add.at(sums, word * SIZE + places[other, k], signs[other, k])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(WORDS // BLOCK, dtype=np.int32)), pa.array([x.tobytes() for x in sums.reshape(-1, BLOCK * SIZE)], pa.binary())],
        ["block", "vectors"],
    )


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, vectors in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums.setdefault(block, np.zeros(BLOCK * SIZE))
            sums[block] += np.frombuffer(vectors, np.float32)
    for block, vectors in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([vectors.astype(np.float32).tobytes()], pa.binary())], ["block", "vectors"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all word slots, from the neighbours of every word of all ``texts(text)``."""
    schema = "block int, vectors binary"
    merged = texts.mapInArrow(_context_sums, schema).repartition("block").mapInArrow(_added, schema)
    vectors = np.zeros((WORDS // BLOCK, BLOCK * SIZE), np.float32)
    for row in merged.toLocalIterator():
        vectors[row.block] = np.frombuffer(row.vectors, np.float32)
    vectors = vectors.reshape(WORDS, SIZE)
    return vectors / np.maximum(1e-6, np.linalg.norm(vectors, axis=1, keepdims=True))


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without words."""
    slots, first = _slots(texts)
    counts = np.diff(first)
    out = np.zeros((len(texts), SIZE), np.float32)
    some = np.flatnonzero(counts)
    if len(some):
        out[some] = np.add.reduceat(vectors[slots], first[some], axis=0) / counts[some, None]
    return out


def _vectors(inputs: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(inputs), np.float32).reshape(-1, SIZE)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard's number of vectors, their sum and the sum of their squares."""
    sums = np.zeros(1 + 2 * SIZE)
    for batch in batches:
        x = _vectors(batch.column("input").to_pylist()).astype(np.float64)
        sums += np.concatenate(([len(x)], x.sum(0), (x * x).sum(0)))
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])


class Network:
    """Two layers over pooled vectors; the log-odds are scaled by a fitted temperature."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, prior: float, hidden: int = 32, epochs: int = 60):
        random = np.random.default_rng(5)
        order = random.permutation(len(inputs))
        inputs, labels = inputs[order], labels[order]
        held = len(inputs) // 5
        self.mean = inputs.mean(0) if len(inputs) else np.zeros(SIZE)
        self.spread = inputs.std(0) + 1e-6 if len(inputs) else np.ones(SIZE)
        self.weights = [
            random.normal(0, SIZE**-0.5, (SIZE, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1),
        ]
        self.factor, self.shift = 1.0, prior_shift(prior, labels)
        x, y = (inputs[held:] - self.mean) / self.spread, labels[held:]
        steps = Adam(self.weights, RATE)
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // GROUP)):
                if len(rows):
                    steps.update(self._slopes(x[rows], y[rows], 1.0))
        self.factor = temperature(self.logits(inputs[:held]), labels[:held])

    def _slopes(self, x: np.ndarray, labels: np.ndarray, weights: np.ndarray | float) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inner = np.maximum(0, x @ w1 + b1)
        error = weights * (sigmoid(inner @ w2 + b2) - labels) / len(x)
        back = np.outer(error, w2) * (inner > 0)
        return [x.T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, np.array([error.sum()])]

    def slopes(self, inputs: list[bytes], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """How the mean weighted error changes with every weight, for inputs given as bytes."""
        return self._slopes((_vectors(inputs) - self.mean) / self.spread, labels, weights)

    def logits_of(self, inputs: list[bytes]) -> np.ndarray:
        return self.logits(_vectors(inputs))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum(0, (inputs - self.mean) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) * self.factor + self.shift)


def quality_scorer(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text"):
    """Learn to score quality; returns a function from a text column to a score column.

    Word vectors come from all texts of ``docs``. The network learns from all
    labelled documents, both labels with the same weight; a fifth of them only
    calibrates it. A score is the probability of label 1, from the text
    alone; null and empty texts have one too. Without any labelled document
    every score is 0.5.
    """
    spark = docs.sparkSession
    vectors = word_vectors(docs.select(F.col(text_col).alias("text")))
    held = spark.sparkContext.broadcast(vectors)
    known, counts = label_of_each_id(labels, label_col, id_col)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                found = pooled(texts, held.value)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.tobytes() for x in found], pa.binary())], ["id", "input"])

    # Only the short vectors travel to the labels, not the texts.
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    network = Network(np.zeros((0, SIZE)), np.zeros(0), 0.5)
    if counts:
        rows = in_shards(one_for_each_id(texts.mapInArrow(pool, "id string, input binary"), known.withColumnRenamed(id_col, "id")), counts, held=5)
        # One row for each shard.
        n, *sums = sum(np.frombuffer(r.sums) for r in rows.select("input").mapInArrow(_moments, "sums binary").collect())
        network.mean = np.array(sums[:SIZE]) / max(1, n)
        network.spread = np.sqrt(np.maximum(0, np.array(sums[SIZE:]) / max(1, n) - network.mean**2)) + 1e-6
        train(network, rows, RATE, PASSES, GROUP)
        calibrate(network, rows, counts)
    else:
        network.weights = [np.zeros_like(w) for w in network.weights]
    model = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [model.value.scores(pooled(texts, held.value)) for _, texts in text_slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether the row is kept from learning: the checksum of its id, as text, falls in one of ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def quality_report(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Per document its quality score, learnt from four fifths of the labelled rows."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0))
    score = quality_scorer(docs, labels)
    return docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
