"""Score texts for toxicity with a small convolutional network over hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcount.llm.learning import calibrate, in_shards, label_of_each_id, one_for_each_id, sigmoid, train
from quillcount.llm.quality import held_out
from quillcount.llm.work import text_slices
from quillcount.llm.words import BY_KIND, U, hash_words
from quillcount.sources.corpus import read_table

WORD_BITS, SIZE, FILTERS, WIDTHS = 16, 12, 8, (1, 2, 3)
PASSES, RATE, GROUP = 8, 0.01, 64
#: Thresholds are multiples of one part in so many.
STEPS = 1000


def word_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed slots of the lower-cased words, each text closed by slot 0, and where texts begin."""
    words, first = hash_words([t.lower() for t in texts], BY_KIND)
    slots = np.zeros(len(words) + len(texts), np.int32)
    slots[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(first))] = (words >> U(64 - WORD_BITS)).astype(np.int32) | 1
    return slots, first + np.arange(len(first))


class ConvolutionalNetwork:
    """Word embeddings, filters over one to three neighbouring words, the maximum of each, and a linear layer."""

    def __init__(self) -> None:
        random = np.random.default_rng(3)
        self.embedding = random.normal(0, 0.1, (1 << WORD_BITS, SIZE)).astype(np.float32)
        self.filters = [random.normal(0, (SIZE * w) ** -0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out = np.full(len(WIDTHS) * FILTERS, 0.3, np.float32)
        self.base = np.full(1, -1.0, np.float32)
        self.factor, self.shift = 1.0, 0.0

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out, self.base]

    def _maps(self, slots: np.ndarray) -> np.ndarray:
        """Every filter at every word; a filter may reach into the next text's first words only past slot 0."""
        words = self.embedding[slots]
        maps = np.empty((len(slots), len(WIDTHS) * FILTERS), np.float32)
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            at = words @ filters[0]
            for j in range(1, width):
                at[:-j] += words[j:] @ filters[j]
            maps[:, k * FILTERS : (k + 1) * FILTERS] = at
            if width > 1:
                # What crosses the end of a text must not count.
                for j in range(1, width):
                    ends = np.flatnonzero(slots == 0)
                    maps[np.maximum(ends - j + 1, 0), k * FILTERS : (k + 1) * FILTERS] = -1e3
        return maps

    def logits(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) < 2:
            return np.zeros(0)
        best = np.maximum.reduceat(self._maps(slots), first[:-1], axis=0)
        return np.maximum(0, best + self.bias) @ self.out + self.base

    def scores(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(slots, first).astype(np.float64) * self.factor + self.shift)

    def logits_of(self, texts: list[bytes]) -> np.ndarray:
        """The log-odds of texts given as the bytes of their slots."""
        return self.logits(np.frombuffer(b"".join(texts), np.int32), np.cumsum([0, *(len(t) // 4 for t in texts)]))

    def slopes(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """How the mean weighted error on the texts changes with every weight of the network."""
        slots, first = np.frombuffer(b"".join(texts), np.int32), np.cumsum([0, *(len(t) // 4 for t in texts)])
        maps = self._maps(slots)
        best = np.maximum.reduceat(maps, first[:-1], axis=0)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        active = best + self.bias > 0
        inner = np.where(active, best + self.bias, 0)
        error = (weights * (sigmoid(inner @ self.out + self.base) - labels) / len(texts)).astype(np.float32)
        back = error[:, None] * self.out * active
        # Only the place of each maximum passes anything back.
        place, column = np.nonzero(maps == best[text])
        _, once = np.unique(text[place] * maps.shape[1] + column, return_index=True)
        place, column = place[once], column[once]
        slope = back[text[place], column]
        d_embedding, d_filters = np.zeros_like(self.embedding), [np.zeros_like(f) for f in self.filters]
        for k, width in enumerate(WIDTHS):
            mine = (column // FILTERS == k) & (slope != 0)
            at, f, g = place[mine], column[mine] % FILTERS, slope[mine, None]
            for j in range(width):
                word = slots[np.minimum(at + j, len(slots) - 1)]
                np.add.at(d_embedding, word, g * self.filters[k][j][:, f].T)
                np.add.at(d_filters[k][j].T, f, g * self.embedding[word])
        return [d_embedding, *d_filters, back.sum(0), inner.T @ error, np.array([error.sum()], np.float32)]


def toxicity_scorer(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
):
    """Learn to score toxicity; returns a function from text to score, and a threshold per language.

    The network learns from all labelled documents; both labels weigh the
    same. A quarter of the documents is held back to calibrate the scores and
    to set, for every language, the threshold with the best F1; ``None``
    stands for languages with too few rows. A score is a probability from the
    text alone; null and empty texts have one too.
    """
    spark = docs.sparkSession
    known, counts = label_of_each_id(labels, label_col, id_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                slots, first = word_slots(texts)
                short = slots.astype(np.uint16)
                cut = [short[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(cut, pa.binary())], ["id", "lang", "input"])

    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [np.frombuffer(x, np.uint16).astype(np.int32).tobytes() for x in batch.column("input").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(slots, pa.binary())], ["label", "lang", "input"])

    lang = F.col(lang_col) if lang_col in docs.columns else F.lit(None)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), lang.cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    network, thresholds = ConvolutionalNetwork(), {None: 0.5}
    if counts:
        # Slots of two bytes travel to the labels, not the texts.
        found = one_for_each_id(texts.mapInArrow(hashed, "id string, lang string, input binary"), known.withColumnRenamed(id_col, "id"))
        rows = in_shards(found.mapInArrow(widened, "label int, lang string, input binary"), counts, held=4)
        train(network, rows, RATE, PASSES, GROUP)
        thresholds |= best_thresholds(calibrate(network, rows, counts))
    model = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [model.value.scores(*word_slots(texts)) for _, texts in text_slices(batch)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score, thresholds


def best_thresholds(scored: DataFrame, fewest: int = 50) -> dict[str | None, float]:
    """For each language with enough rows, and None for all, the score from which calling a text toxic gives the best F1."""
    langs = F.array_distinct(F.array(F.lit(None).cast("string"), F.col("lang")))
    steps = scored.select(F.explode(langs).alias("lang"), "label", F.floor(F.col("score") * STEPS).alias("step"))
    steps = steps.groupBy("lang", "step").agg(F.count("*").alias("n"), F.sum("label").alias("hits"))
    whole = Window.partitionBy("lang")
    above = whole.orderBy(F.desc("step"))
    f1 = 2 * F.sum("hits").over(above) / (F.sum("n").over(above) + F.greatest(F.lit(1), F.sum("hits").over(whole)))
    rated = steps.select("lang", "step", f1.alias("f1"), F.sum("n").over(whole).alias("rows")).where((F.col("rows") >= fewest) | F.col("lang").isNull())
    best = rated.groupBy("lang").agg(F.max(F.struct("f1", "step")).alias("best"))
    # One row for each language.
    return {r.lang: r.best.step / STEPS for r in best.collect()}


def toxicity_report(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Per document its toxicity score, learnt from two thirds of the labelled rows.

    ``predicted`` uses one threshold for all; ``toxic_for_language`` uses the
    one calibrated for the document's language.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    score, thresholds = toxicity_scorer(docs, labels)
    own = F.lit(thresholds.pop(None))
    for lang, value in sorted(thresholds.items()):
        own = F.when(F.col("lang") == lang, F.lit(value)).otherwise(own)
    return docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), score("text").alias("score"), own.alias("_own")).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), (F.col("score") >= F.col("_own")).alias("toxic_for_language")
    )
