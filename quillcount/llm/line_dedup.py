"""Drop lines that an earlier document already holds, batch by batch."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.llm.work import LAST_ID, id_or_last, keeps_underscored, stored
from quillcount.session import new_work_dir
from quillcount.sources.corpus import read_table

SPACE = " \t\n\x0b\f\r"
KEY = ["_k1", "_k2"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    # Only ASCII letters change case, so other lines go through a character table.
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.octet_length(line) == F.length(line)
    return F.btrim(F.when(plain, F.lower(line)).otherwise(F.translate(line, upper, lower)), F.lit(SPACE))


class LineRuns:
    """Line hashes seen so far, as sorted runs on levels, with the document that holds each first.

    Every batch adds one run to the lowest level. When a level holds
    ``fanout`` runs they are merged into one run of the next level, so there
    are never more than a few runs a level and each hash is rewritten once a
    level. Runs are tables bucketed and sorted by hash below the shared
    checkpoint folder: a new batch is shuffled once, to their buckets, and
    merge-joined with all of them; the runs do not move.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def _write(self, run: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        path = new_work_dir(self.spark, "line-run")
        run.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(name)
        return self.spark.table(name)

    def runs(self) -> list[DataFrame]:
        return [run for runs in self.levels for run in runs]

    def add(self, keys: DataFrame) -> None:
        """Add the hashes of ``keys(_k1, _k2, _id)`` that no run holds yet, with the smallest id of each."""
        fresh = keys.groupBy(*KEY).agg(F.min("_id").alias("_id"))
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), KEY, "left_anti")
        self._put(fresh, 0)

    def _put(self, run: DataFrame, at: int) -> None:
        if at == len(self.levels):
            self.levels.append([])
        self.levels[at].append(self._write(run))
        if len(self.levels[at]) >= self.fanout:
            merged, self.levels[at] = self.levels[at], []
            whole = merged[0]
            for other in merged[1:]:
                whole = whole.union(other)
            self._put(whole, at + 1)

    def first_holders(self) -> DataFrame:
        """``(_k1, _k2, _id)``: every hash once, with the first document that holds it."""
        runs = self.runs()
        whole = runs[0]
        for run in runs[1:]:
            whole = whole.union(run)
        return whole


@keeps_underscored
def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines that a document with a smaller id holds too.

    Lines end at ``\\n`` and compare by :func:`line_key`; keys shorter than
    ``min_chars`` always stay. Repeats inside one document stay as well.
    Documents come in ``batches`` of rising ids, each compared with the runs
    of those before it. Adds ``n_lines`` (before) and ``n_dropped``, replacing
    columns of these names. Kept lines are joined by ``\\n``; a null or empty
    text has one empty line and becomes ``''``. Rows that share an id count as
    one document, and a null id comes last. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # A row is known by its id and text, so ids may repeat.
    rows = docs.drop("n_lines", "n_dropped").withColumns(
        {"_id": id_or_last(id_col), "_text": F.coalesce(F.col(text_col), F.lit("")), "_row": F.xxhash64(text_col)}
    )
    # Keys are worked out once, in a pass of their own; hashing refers to them several times.
    hashed = F.transform(F.transform(F.split("_text", "\n"), line_key), lambda key: _hash(key, min_chars))
    lines = stored(
        rows.select("_id", "_row", F.posexplode(hashed).alias("_line", "_hash")).select("_id", "_row", "_line", "_hash._k1", "_hash._k2"),
        "lines",
    )
    keyed = lines.where("_k1 is not null")
    cuts = sorted(set(keyed.approxQuantile("_id", [i / batches for i in range(1, batches)], 0.01)))
    # Quantiles are doubles, and the largest ids round up past the range of a long. No id lies above such a cut.
    cuts = [cut for cut in cuts if cut < LAST_ID]
    seen, low = LineRuns(spark), None
    for high in [*cuts, None]:
        part = keyed if low is None else keyed.where(F.col("_id") > F.lit(int(low)))
        seen.add((part if high is None else part.where(F.col("_id") <= F.lit(int(high)))).select(*KEY, "_id"))
        low = high
    held = seen.first_holders().withColumn("_held", F.lit(True))
    flagged = lines.join(held, ["_id", *KEY], "left").select(
        "_id", "_row", F.struct("_line", (F.col("_k1").isNotNull() & F.col("_held").isNull()).alias("drop")).alias("_flag")
    )
    flags = (
        flagged.groupBy("_id", "_row").agg(F.sort_array(F.collect_set("_flag")).alias("_flags"), F.max("_flag.drop").alias("_any"))
        .where("_any").select("_id", "_row", F.col("_flags.drop").alias("_drops"))
    )
    whole = rows.join(flags.hint("shuffle_hash"), ["_id", "_row"], "left")
    stays = F.filter(F.split("_text", "\n"), lambda line, i: ~F.get(F.col("_drops"), i))
    text = F.when(F.col("_drops").isNull(), F.col("_text")).otherwise(F.array_join(stays, "\n"))
    n_dropped = F.coalesce(F.size(F.filter("_drops", lambda x: x)), F.lit(0))
    n_dropped = F.when(F.col("_drops").isNull(), 0).otherwise(n_dropped).cast("long")
    n_lines = (F.length("_text") - F.length(F.replace("_text", F.lit("\n"), F.lit(""))) + 1).cast("long")
    return whole.select(
        *[(text.alias(c) if c == text_col else F.col(c)) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n_lines.alias("n_lines"), n_dropped.alias("n_dropped"),
    )


def _hash(key: Column, min_chars: int) -> Column:
    """Two independent 64-bit hashes of a key; nulls for one that is too short."""
    long = F.length(key) >= min_chars
    return F.struct(F.when(long, F.xxhash64(key)).alias("_k1"), F.when(long, F.xxhash64(F.lit(7), key)).alias("_k2"))


def repeated_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many an earlier document holds, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
