"""Mix sources to target weights, with a ceiling on how often a text repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcount.llm.work import keeps_underscored, stored
from quillcount.sources.corpus import read_table

#: Every run of characters other than ASCII white space is a word.
WORD = r"[^\x20\x09-\x0D]+"
SLOTS_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """Words per unit of weight at which the sources' capped shares add up to ``total``.

    ``sources`` has ``source_size`` and ``weight``. Sources whose share
    exceeds ``max_epochs`` times their size are held there, and the rest is
    shared again by weight, until no share is too large. Each pass brings
    back two sums, never the sources.
    """
    ceiling, share = F.col("source_size") * F.lit(float(max_epochs)), None
    while True:
        held = F.lit(False) if share is None else ceiling <= F.col("weight") * F.lit(share)
        full, free = sources.agg(
            F.sum(F.when(held, ceiling).otherwise(0.0)), F.sum(F.when(held, 0.0).otherwise(F.col("weight").cast("double")))
        ).first()
        if not free:
            return float("inf") if share is None else share
        now = max(0.0, (total - full) / free)
        if share is not None and now <= share:
            return share
        share = now


@keeps_underscored
def mix_sources(
    docs: DataFrame, weights: DataFrame, epochs: float = 1.0, max_epochs: float = 2.0, seed: int = 42,
    id_col: str = "doc_id", source_col: str = "source", size: Column | None = None,
) -> DataFrame:
    """How often each document is taken so that sources meet their weights.

    ``weights`` has one row ``(source, weight)`` per source, the missing
    source included; sources without a row, and null weights, count as 0. The
    mix holds ``epochs`` times all words. Adds ``size``, ``source_size``,
    ``target`` (words wanted of the source), ``copies`` and ``taken`` (size
    times copies); columns of these names are replaced. A source is taken as
    often as fits whole, and for the remaining fraction the documents with the
    smallest seeded hash are taken once more, up to the point nearest to the
    target. No document is cut, and none is taken more than ``max_epochs``
    times, rounded up. Rows that share an id are taken alike; empty documents
    have size 0; an empty table gives an empty result.
    """
    made = ["size", "source_size", "target", "copies", "taken"]
    size = word_count() if size is None else size
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    slot = F.shiftright(F.col("_order"), 63 - SLOTS_BITS)
    rows = docs.withColumns({"_size": size, "_order": order}).drop(*made)
    small = stored(rows.select(F.col(source_col).alias("_source"), "_size", "_order"), "sizes")

    slots = stored(small.groupBy("_source", slot.alias("_slot")).agg(F.sum("_size").alias("_words")), "slots")
    same = F.col("_source").eqNullSafe(F.col("_weighed"))
    sources = stored(
        slots.groupBy("_source").agg(F.sum("_words").alias("source_size"))
        .join(weights.select(F.col("source").alias("_weighed"), "weight"), same, "left")
        .select("_source", "source_size", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")),
        "sources",
    )
    total = epochs * (sources.agg(F.sum("source_size")).first()[0] or 0)
    share = level(sources, total, max_epochs)
    ceiling = F.col("source_size") * F.lit(float(max_epochs))
    target = F.when(F.col("weight") > 0, F.least(ceiling, F.col("weight") * F.lit(share))).otherwise(0.0)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        sources.withColumn("target", target)
        .withColumn("_whole", F.floor(times))
        .withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    )

    # The fraction ends inside one slot of each source; only that slot is put in order.
    upto = Window.partitionBy("_source").orderBy("_slot")
    ends = (
        slots.withColumn("_upto", F.sum("_words").over(upto)).withColumnRenamed("_source", "_of")
        .join(plan.select("_source", "_rest"), F.col("_of").eqNullSafe(F.col("_source")))
        .where((F.col("_upto") > F.col("_rest")) & (F.col("_upto") - F.col("_words") <= F.col("_rest")))
        .select("_of", F.col("_slot").alias("_end"), (F.col("_rest") - F.col("_upto") + F.col("_words")).alias("_left"))
    )
    inside = (
        small.withColumn("_slot", slot).join(ends, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_slot") == F.col("_end")))
        .groupBy("_source", "_order", "_left").agg(F.sum("_size").alias("_words"))
        .withColumn("_upto", F.sum("_words").over(Window.partitionBy("_source").orderBy("_order")))
        .where(F.col("_upto") - F.col("_words") / 2 <= F.col("_left"))
        .groupBy(F.col("_source").alias("_of2")).agg(F.max("_order").alias("_last"))
    )
    cut = (
        plan.join(ends, F.col("_source").eqNullSafe(F.col("_of")), "left")
        .join(inside, F.col("_source").eqNullSafe(F.col("_of2")), "left")
        .select(
            F.col("_source").alias("_planned"), "source_size", "target", "_whole",
            F.when(F.col("_rest") <= 0, F.lit(-1)).otherwise(
                F.coalesce("_last", F.shiftleft(F.col("_end").cast("long"), 63 - SLOTS_BITS) - 1, F.lit((1 << 63) - 1))
            ).alias("_last"),
        )
    )
    cut = stored(cut, "mix-plan")
    return (
        rows.join(cut, F.col(source_col).eqNullSafe(F.col("_planned")), "left")
        .withColumn("copies", (F.col("_whole") + F.when(F.col("_order") <= F.col("_last"), 1).otherwise(0)).cast("long"))
        .withColumn("taken", F.col("_size") * F.col("copies"))
        .withColumnRenamed("_size", "size")
        .drop("_order", "_planned", "_whole", "_last")
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as many times as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_copy")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), source_col: str = "source") -> DataFrame:
    """``(source, weight)``: the sources in code-point order, null last, weigh ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(w) for w in weights])
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(values, (place % len(weights) + 1).cast("int")).alias("weight")
    )


def mixed_sources_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed to 1.5 times their words, sources weighing 3, 1 and 2 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count().alias("words")), "words")
    mixed = mix_sources(sized, cycled_weights(sized), epochs=1.5, max_epochs=2.0, size=F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
