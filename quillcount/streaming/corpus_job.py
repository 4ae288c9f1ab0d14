"""The streaming corpus job: keep the three keyed tables current from a record stream.

One stateful aggregation carries the whole job. Each kept line yields a
``('phrase', phrase)`` row and each token a ``('word', word)`` row;
``('stat', ...)`` rows count records, kept lines and tokens, and
``('position', partition)`` rows track the greatest offset processed.
``groupBy(kind, key)`` in update mode then emits, per micro-batch, the
*absolute* running totals of every key the batch touched: new phrases,
changed word counts, the run totals and the positions reached.
``foreachBatch`` appends those rows to the store's log of changes in one
committed write, so tables and positions always belong together, and
replaying a micro-batch after a failure writes the same totals again and
changes nothing. Offsets and aggregation state live in the checkpoint. A new
run (a new checkpoint) resumes from the stored positions.

A job can continue tables left by an earlier run: the stored word counts are
frozen beside the checkpoint when the job first starts, and every write
adds the stream's total to that frozen count, so stored counts are added
exactly once however many micro-batches run or replay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quillcount.functions.text import decode_utf8, is_kept_line, to_word, tokens, trim_phrase
from quillcount.sources.changes import (
    PHRASE_SIZE,
    POSITIONS,
    STATS,
    WORD_COUNT,
    WORD_SIZE,
    append_changes,
    next_run,
    read_table,
    table_path,
)
from quillcount.sources.store import (
    PHRASE_SIZE_SCHEMA,
    WORD_COUNT_SCHEMA,
    WORD_SIZE_SCHEMA,
    current_version,
    scan_table,
    version_path,
    write_table,
)
from quillcount.streaming.sources import distinct_records, subscribed


@dataclass
class StreamJob:
    """Handle of a running corpus stream: stop it, wait for it, find its tables."""

    query: StreamingQuery
    store_dir: str
    checkpoint_dir: str

    def stop(self) -> None:
        self.query.stop()

    def await_termination(self, timeout: float | None = None):
        return self.query.awaitTermination(timeout)


def _item(kind: str, key, offset=None, times=None) -> F.Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        key.alias("key"),
        (offset if offset is not None else F.lit(None).cast("bigint")).alias("offset"),
        (times if times is not None else F.lit(1)).cast("bigint").alias("times"),
    )


def record_items(records: DataFrame) -> DataFrame:
    """``(kind, key, offset, times)``: what each record adds to the totals.

    Kinds: ``phrase`` (lines per distinct phrase), ``word`` (occurrences per
    word), ``stat`` (``records``, ``processed_lines``, ``word_count``) and
    ``position`` (per topic partition, the greatest offset processed, null
    values included). Each record is decoded and tokenized once and turned
    into all its rows by one explode.
    """
    line = decode_utf8(F.col("value"))
    has_line = F.col("value").isNotNull()
    kept = has_line & is_kept_line(line)
    phrase = trim_phrase(line)
    none = F.array().cast("array<struct<kind:string,key:string,offset:bigint,times:bigint>>")
    # A phrase's tokens add to the total at once, in one row.
    of_tokens = lambda found: F.concat(
        F.transform(found, lambda t: _item("word", to_word(t))),
        F.when(F.size(found) > 0, F.array(_item("stat", F.lit("word_count"), times=F.size(found)))).otherwise(none),
    )
    rows = F.concat(
        F.array(_item("position", F.col("partition").cast("string"), F.col("offset"))),
        F.when(has_line, F.array(_item("stat", F.lit("records")))).otherwise(none),
        F.when(kept, F.array(_item("phrase", phrase), _item("stat", F.lit("processed_lines")))).otherwise(none),
        F.when(kept, F.flatten(F.transform(F.array(tokens(phrase)), of_tokens))).otherwise(none),
    )
    return records.select(F.explode(rows).alias("item")).select("item.*")


def keyed_totals(records: DataFrame) -> DataFrame:
    """Running ``(kind, key, count, max_offset)`` over a stream of distinct records (see ``record_items``)."""
    return record_items(records).groupBy("kind", "key").agg(F.sum("times").alias("count"), F.max("offset").alias("max_offset"))


def _write_batch(spark: SparkSession, store_dir: str, topic: str, seed_counts_path: str | None, run: int | None = None):
    """What writes the micro-batches of a run; without a number it is the store's next one."""
    run = run or next_run(spark, store_dir)
    seed = scan_table(spark, seed_counts_path, WORD_COUNT_SCHEMA).where(F.col("count").isNotNull()) if seed_counts_path else None
    if seed is not None and seed.isEmpty():
        seed = None
    is_position = F.col("kind") == "position"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "kind",
            F.when(is_position, F.concat("key", F.lit("/" + topic))).otherwise(F.col("key")).alias("key"),
            F.when(is_position, F.col("max_offset") + 1).otherwise(F.col("count")).alias("value"),
        )
        if seed is None:
            append_changes(store_dir, rows, run, batch_id)
            return
        # Both uses need the batch. Kept so, its state is worked out once; a lost executor fails the batch, which is then replayed.
        rows = rows.localCheckpoint()
        # Only the batch's words are looked up in the frozen counts.
        words = rows.where(F.col("kind") == "word").select(F.col("key").alias("word"))
        starts = seed.join(words, "word", "left_semi").select(F.lit("word").alias("kind"), F.col("word").alias("key"), "count")
        value = F.col("value") + F.coalesce("count", F.lit(0))
        append_changes(store_dir, rows.join(starts, ["kind", "key"], "left").select("kind", "key", value.alias("value")), run, batch_id)

    return write


def stored_positions(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(topic, partition, next_offset)`` committed with the tables: where a new run resumes."""
    return read_table(spark, store_dir, POSITIONS)


def run_stats(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row of totals: records, kept lines and tokens seen so far."""
    stats = read_table(spark, store_dir, STATS)
    return stats.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("stat") == name, F.col("value"))), F.lit(0)).cast("bigint").alias(name)
            for name in ("records", "processed_lines", "word_count")
        ]
    )


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state_if_unset(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider.

    The job's state (every distinct phrase, word and record key) grows with
    the input; RocksDB keeps it on local disk instead of the executor heap.
    A checkpoint remembers its provider, so this only affects new queries.
    """
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def freeze_seed(spark: SparkSession, store_dir: str, checkpoint_dir: str) -> tuple[str, int]:
    """Copy the store's word counts beside the checkpoint when a job first starts; returns the copy and the run's number.

    The stream adds its own totals to this copy, so counts left by a batch
    run or an earlier stream are continued. A restarted job finds the copy
    and reuses it, even an empty one, so the starting counts never move. The
    copy's version is the run's number, which a restart so keeps.
    """
    path = table_path(checkpoint_dir, "_seed_word_count")
    run = current_version(spark, path)
    if run == 0:
        run = next_run(spark, store_dir)
        read_table(spark, store_dir, WORD_COUNT).write.mode("overwrite").parquet(version_path(path, run))
    return path, run


def seed_tables(spark: SparkSession, store_dir: str, base: dict[str, DataFrame]) -> None:
    """Start the job's tables as copies of stored tables, if they have no version yet."""
    schemas = {PHRASE_SIZE: PHRASE_SIZE_SCHEMA, WORD_SIZE: WORD_SIZE_SCHEMA, WORD_COUNT: WORD_COUNT_SCHEMA}
    for name, df in base.items():
        path = table_path(store_dir, name)
        if current_version(spark, path) == 0:
            write_table(spark, path, df, schemas[name])


def start_corpus_stream(
    spark: SparkSession,
    records: DataFrame,
    topic: str,
    store_dir: str,
    checkpoint_dir: str,
    trigger_interval_ms: int | None = None,
    available_now: bool = False,
    stored_tables: dict[str, DataFrame] | None = None,
    deduplicate: bool = True,
) -> StreamJob:
    """Start the job on a stream of records and return a stoppable handle.

    ``records`` is a streaming DataFrame with the record schema (Kafka or
    files). An empty topic and a missing trigger interval are rejected
    (``available_now`` processes what is there and stops). Tables that
    ``store_dir`` holds already are continued: the stream adds to their word
    counts. ``stored_tables`` starts an empty store from tables kept elsewhere:
    keys ``phrase_size``, ``word_size`` and ``word_count``.

    ``deduplicate`` drops repeated deliveries of a (topic, partition, offset)
    and keeps every key in state. Replays of record dumps need it; the Kafka
    source reads each offset once per checkpointed query, so a Kafka job can
    turn it off and keep its state to the vocabulary and phrases.
    """
    if not topic:
        raise ValueError("topic must not be empty")
    if trigger_interval_ms is None and not available_now:
        raise ValueError("a trigger interval is required")
    use_rocksdb_state_if_unset(spark)
    stored_tables = stored_tables or {}
    if stored_tables:
        seed_tables(spark, store_dir, stored_tables)
    seed_path, run = freeze_seed(spark, store_dir, checkpoint_dir)
    selected = subscribed(records, topic)
    totals = keyed_totals(distinct_records(selected) if deduplicate else selected)
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_write_batch(spark, store_dir, topic, seed_path, run))
        .option("checkpointLocation", table_path(checkpoint_dir, "_checkpoint"))
        .queryName(f"corpus-stream-{abs(hash(store_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{int(trigger_interval_ms)} milliseconds")
    return StreamJob(writer.start(), store_dir, checkpoint_dir)


def read_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, store_dir, name) for name in (PHRASE_SIZE, WORD_SIZE, WORD_COUNT)}


__all__ = [
    "StreamJob",
    "keyed_totals",
    "read_tables",
    "run_stats",
    "start_corpus_stream",
    "stored_positions",
]
