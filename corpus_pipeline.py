"""Prepare a document table for training, stage by stage.

``STAGES`` lists the stages in order. Each is a function of the session, the
documents that the stage before kept, and the folder of tables; its result is
written as Parquet and read back for the next. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.bpe import encode_texts, load_vocabulary
from quillcount.llm.line_dedup import drop_repeated_lines
from quillcount.llm.mixing import cycled_weights, mix_sources, repeat_rows
from quillcount.llm.quality import quality_scorer
from quillcount.llm.simhash import group_near_copies
from quillcount.llm.work import id_or_last, stored
from quillcount.sources.corpus import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose calibrated chance of being good is under 0.3."""
    score = quality_scorer(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(score("text") >= 0.3)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds too; documents left without text go."""
    left = drop_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    return left.where(~emptied).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; those without an id come last."""
    # Ids may be missing or repeat, so rows are told apart by a number of their own.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = group_near_copies(rows, id_col="_row").join(rows.select("_row", id_or_last("doc_id").alias("_id")), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct("_id", "_row")).alias("_first")).select("_first._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh 3, 1 and 2 in turn, none more than twice."""
    return repeat_rows(mix_sources(docs, cycled_weights(docs), epochs=1.5, max_epochs=2.0)).select(docs.columns)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_texts(docs, load_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_lines_seen_before),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_to_weights),
    ("tokens", encode_to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, tables_dir)
        if name != STAGES[-1][0]:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
