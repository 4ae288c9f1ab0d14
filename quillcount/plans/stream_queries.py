"""Queries over the topic of play lines, read as a stream.

The topic dump ``topic_records`` is read with Spark's file stream source
(the offline stand-in for the Kafka source; both give the same record
schema) and processed with ``availableNow``, so each query runs the stream
to the end of the dump and returns the resulting table. Checkpoints and
tables go to a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quillcount.functions.text import decode_utf8, is_kept_line, tokens, trim_phrase, utf16_length
from quillcount.operators import corpus as ops
from quillcount.operators.running import max_before
from quillcount.operators.ranking import top_k
from quillcount.plans.batch_job import BATCH_CORPUS_JOB_SQL, run_batch_job, tables_as_rows
from quillcount.plans.corpus_tables import corpus_lines, count_files, duckdb_lower, duckdb_tokens, duckdb_utf16_length, top_lists_from_items
from quillcount.plans.store_tables import stored_phrase_sizes, stored_word_counts, stored_word_sizes
from quillcount.session import new_work_dir
from quillcount.sources.corpus import read_table, table_path
from quillcount.sources.store import scan_table, upsert_table
from quillcount.streaming import corpus_job as job
from quillcount.streaming.sources import (
    RECORD_KEY,
    distinct_records,
    from_positions,
    record_file_stream,
    record_lines as decode_record_lines,
    subscribed,
)
from quillcount.streaming.tables import last_trigger, latest_rows, run_stream

PLAY_LINES = "play-lines"
BATCH_LISTS_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("list", StringType()),
        StructField("rank", IntegerType()),
        StructField("item", StringType()),
        StructField("value", LongType()),
    ]
)
LATE_AFTER_SECONDS = 3600
#: Offsets are compared with batch ranges in slots of 2^12.
OFFSET_SLOT_BITS = 12


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_file_stream(spark, table_path(tables_dir, "topic_records"))


def _run_corpus_job(spark: SparkSession, tables_dir: str, seeded: bool = False, resume: bool = False) -> str:
    work = new_work_dir(spark, "corpus-stream")
    records = topic_stream(spark, tables_dir)
    if resume:
        records = from_positions(records, read_table(spark, tables_dir, "stream_offsets"))
    stored = None
    if seeded or resume:
        stored = {
            job.PHRASE_SIZE: stored_phrase_sizes(spark, tables_dir),
            job.WORD_SIZE: stored_word_sizes(spark, tables_dir),
            job.WORD_COUNT: stored_word_counts(spark, tables_dir),
        }
    handle = job.start_corpus_stream(
        spark, records, PLAY_LINES, f"{work}/tables", f"{work}/checkpoint", available_now=True, stored_tables=stored
    )
    handle.await_termination()
    return handle.store_dir


def stream_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three tables the streaming job keeps, after the whole topic, from empty stores."""
    return tables_as_rows(job.read_tables(spark, _run_corpus_job(spark, tables_dir)))


def stream_job_seeded_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job continuing the stored tables: counts add to stored counts."""
    return tables_as_rows(job.read_tables(spark, _run_corpus_job(spark, tables_dir, seeded=True)))


def stream_restart_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume from committed positions onto the stored tables, counting each record once."""
    return tables_as_rows(job.read_tables(spark, _run_corpus_job(spark, tables_dir, resume=True)))


def corpus_then_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch run over the corpus, then two streaming runs that continue its tables.

    The first stream stops at the committed positions. The second is a new
    run that takes up from the positions stored with the tables. Returns the
    three tables and the positions as ``(table_name, key, value)``.
    """
    store_dir = new_work_dir(spark, "corpus-then-topic")
    files = count_files(spark, tables_dir).collect()[0]["files_processed"]
    run_batch_job(spark, corpus_lines(spark, tables_dir), files, store_dir)
    records = topic_stream(spark, tables_dir)
    stops = read_table(spark, tables_dir, "stream_offsets").select("topic", "partition", "next_offset")
    before = records.join(stops, ["topic", "partition"]).where(F.col("offset") < F.col("next_offset")).drop("next_offset")
    job.start_corpus_stream(spark, before, PLAY_LINES, store_dir, f"{store_dir}/first-run", available_now=True).await_termination()
    rest = from_positions(records, job.stored_positions(spark, store_dir))
    job.start_corpus_stream(spark, rest, PLAY_LINES, store_dir, f"{store_dir}/second-run", available_now=True).await_termination()
    positions = job.stored_positions(spark, store_dir).select(
        F.lit("next_offset").alias("table_name"), F.col("partition").cast("string").alias("key"), F.col("next_offset").alias("value")
    )
    return tables_as_rows(job.read_tables(spark, store_dir)).unionByName(positions)


def topic_phrases(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Phrases of the subscribed topic as a stream, with their record's time.

    Questions about which phrases or words occur leave repeated deliveries
    in, since they add nothing, and so keep no record keys in state.
    """
    records = subscribed(topic_stream(spark, tables_dir), PLAY_LINES)
    lines = decode_record_lines(distinct_records(records) if distinct else records)
    return ops.trim_lines(lines.select("timestamp", "line"))


def stream_phrase_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct phrase of the topic with its size, written once, when it first occurs."""
    phrases = topic_phrases(spark, tables_dir, distinct=False).select("phrase").dropDuplicates(["phrase"])
    return run_stream(phrases.select("phrase", utf16_length(F.col("phrase")).alias("size")), "append", "phrase-sizes").drop("trigger")


def stream_word_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word of the topic with its size, written once, when it first occurs."""
    words = ops.words(topic_phrases(spark, tables_dir, distinct=False)).dropDuplicates(["word"])
    return run_stream(words.select("word", utf16_length(F.col("word")).alias("size")), "append", "word-sizes").drop("trigger")


def stream_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A running count of each word of the topic."""
    return latest_rows(ops.word_counts(ops.words(topic_phrases(spark, tables_dir))), ["word"], "word-counts")


def stream_corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of records, kept lines and tokens of the topic."""
    lines = decode_record_lines(distinct_records(subscribed(topic_stream(spark, tables_dir), PLAY_LINES)))
    kept = is_kept_line(F.col("line"))
    n_tokens = F.when(kept, F.size(tokens(trim_phrase(F.col("line")))))
    totals = lines.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(kept).alias("processed_lines"),
        F.coalesce(F.sum(n_tokens), F.lit(0)).cast("bigint").alias("word_count"),
    )
    return last_trigger(run_stream(totals, "complete", "topic-stats"))


def stream_top_common_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-5 words of the running counts; ranked on the table, as sorting a stream is not allowed."""
    return top_k(stream_word_counts(spark, tables_dir), [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def _sink_distinct_records(spark: SparkSession, tables_dir: str, topic: str | None) -> DataFrame:
    """Stream the dump once, dropping repeated deliveries, into a Parquet table."""
    work = new_work_dir(spark, "record-stream")
    records = topic_stream(spark, tables_dir)
    if topic is not None:
        records = subscribed(records, topic)
    query = (
        distinct_records(records)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/records")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/records")


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record of the subscribed topic, all seven columns unchanged."""
    return _sink_distinct_records(spark, tables_dir, PLAY_LINES).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
    )


def stream_dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics with repeated deliveries dropped; re-sends under new offsets stay."""
    return _sink_distinct_records(spark, tables_dir, None).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )


def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text lines of the subscribed topic's distinct records, null values dropped."""
    records = distinct_records(subscribed(read_table(spark, tables_dir, "topic_records"), PLAY_LINES))
    return decode_record_lines(records).select("partition", "offset", "line")


def late_records(records: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic partition: records, late records and the greatest lateness in seconds.

    A record is late when its time is more than ``late_after_seconds`` before
    the latest time among earlier offsets of its partition; that running
    maximum comes from ``max_before``, so a partition holding a third of the
    topic is still spread over many tasks.
    """
    micros = F.unix_micros(F.col("timestamp"))
    with_max = max_before(records.select("topic", "partition", "offset", micros.alias("ts")), ["topic", "partition"], "offset", "ts", "prev_max")
    gap = F.col("prev_max") - F.col("ts")
    is_late = F.col("prev_max").isNotNull() & (gap > late_after_seconds * 1_000_000)
    return with_max.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(is_late, 1)).cast("bigint").alias("late_records"),
        F.coalesce(F.max(F.when(is_late, F.floor(gap / 1_000_000))), F.lit(0)).cast("bigint").alias("max_lateness_seconds"),
    )


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(_sink_distinct_records(spark, tables_dir, None))


def backlog(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per topic partition: committed position, records still to process and records done."""
    committed = positions.select("topic", "partition", "next_offset").dropDuplicates(["topic", "partition"])
    joined = distinct_records(records).select(*RECORD_KEY).join(committed, ["topic", "partition"], "left")
    pending = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return joined.groupBy("topic", "partition").agg(
        F.first("next_offset").alias("next_offset"),
        F.count(F.when(pending, 1)).cast("bigint").alias("backlog"),
        F.count(F.when(~pending, 1)).cast("bigint").alias("processed"),
    )


def stream_backlog_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backlog(read_table(spark, tables_dir, "topic_records"), read_table(spark, tables_dir, "stream_offsets"))


def daily_word_counts(lines: DataFrame) -> DataFrame:
    """Running word counts per UTC day of record time; late records count in their own day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("timestamp")) / 86400).cast("int"))
    phrases = ops.trim_lines(lines.select(day.alias("day"), "line"), keys=["day"])
    return ops.word_counts(ops.words(phrases, keys=["day"]), keys=["day"])


def stream_daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per UTC day of record time over the subscribed topic."""
    lines = decode_record_lines(distinct_records(subscribed(topic_stream(spark, tables_dir), PLAY_LINES)))
    return latest_rows(daily_word_counts(lines), ["day", "word"], "daily-words")


def micro_batch_top_lists(spark: SparkSession, records: DataFrame, work_dir: str, k: int = 5) -> DataFrame:
    """Run a stream of records and return each micro-batch's own three top-k lists.

    Every micro-batch upserts its lists keyed by batch id, list and rank, so
    a replayed batch replaces its own report and leaves the others.
    """
    lines = decode_record_lines(distinct_records(subscribed(records, PLAY_LINES)))

    def report(batch: DataFrame, batch_id: int) -> None:
        phrases = ops.trim_lines(batch.select("line"), keys=[])
        lists = top_lists_from_items(ops.keyed_items(phrases), k).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        upsert_table(spark, f"{work_dir}/lists", lists, ["batch_id", "list", "rank"], BATCH_LISTS_SCHEMA)

    query = (
        lines.writeStream.foreachBatch(report)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return scan_table(spark, f"{work_dir}/lists", BATCH_LISTS_SCHEMA)


def recorded_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Records with the ``batch_id`` of the micro-batch that took them; those that none took are left out.

    ``batches`` has an offset range per batch, topic and partition. Ranges and
    records meet by slots of offsets, so a partition with very many records
    and batches is spread out, and a record is compared with few ranges.
    """
    slots = F.sequence(F.shiftright("from_offset", OFFSET_SLOT_BITS), F.shiftright(F.col("until_offset") - 1, OFFSET_SLOT_BITS))
    ranges = batches.where("from_offset < until_offset").select(
        "topic", "partition", "batch_id", "from_offset", "until_offset", F.explode(slots).alias("slot")
    )
    met = records.withColumn("slot", F.shiftright("offset", OFFSET_SLOT_BITS)).join(ranges, ["topic", "partition", "slot"])
    return met.where("offset >= from_offset and offset < until_offset").drop("slot", "from_offset", "until_offset")


def stream_micro_batch_top_lists(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-5 longest phrases, longest words and commonest words of each recorded micro-batch alone.

    The topic is read once as a stream; ``stream_batches`` tells which
    micro-batch took a record, so a replay gives the lists of the first run.
    """
    work = new_work_dir(spark, "batch-top-lists")
    records = distinct_records(subscribed(topic_stream(spark, tables_dir), PLAY_LINES))
    taken = recorded_batches(records, read_table(spark, tables_dir, "stream_batches"))
    lines = taken.where(F.col("value").isNotNull()).select("batch_id", decode_utf8(F.col("value")).alias("line"))
    query = (
        ops.trim_lines(lines, keys=["batch_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/phrases")
    )
    query.awaitTermination()
    phrases = spark.read.schema("batch_id bigint, phrase string").parquet(f"{work}/phrases")
    return top_lists_from_items(ops.keyed_items(phrases, ["batch_id"]), k, ["batch_id"])


# ---------------------------------------------------------------- DuckDB statements of the same results

# UTF-8 byte sequences as hex pairs: the well-formed ones, then the maximal
# prefixes of a well-formed sequence that are cut short (each of those, and
# each other single byte, stands for one U+FFFD).
_UTF8_WELL_FORMED_HEX = (
    "[0-7][0-9A-F]|C[2-9A-F][89AB][0-9A-F]|D[0-9A-F][89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9ABCEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"
)
_UTF8_CUT_SHORT_HEX = (
    "E0[AB][0-9A-F]|E[1-9ABCEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F][89AB][0-9A-F]|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F][89AB][0-9A-F]|F[1-3][89AB][0-9A-F]"
    "|F48[0-9A-F][89AB][0-9A-F]|F48[0-9A-F]"
)


def duckdb_utf8_repair(expr: str) -> str:
    """DuckDB expression decoding a BLOB as UTF-8, each maximal invalid sequence as U+FFFD."""
    pattern = f"{_UTF8_WELL_FORMED_HEX}|{_UTF8_CUT_SHORT_HEX}|[0-9A-F]{{2}}"
    return (
        f"decode(unhex(array_to_string(list_transform(regexp_extract_all(hex({expr}), '{pattern}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_WELL_FORMED_HEX}') THEN t ELSE 'EFBFBD' END), '')))"
    )


_RECORDS_SQL = """
records AS (SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_records)
"""


def record_words_sql(where: str = "", topics: str = "topic = 'play-lines'") -> str:
    return f"""
WITH {_RECORDS_SQL},
lines AS (
  SELECT topic, partition, "offset", timestamp, {duckdb_utf8_repair('value')} AS line FROM records
  WHERE {topics} AND value IS NOT NULL {where}
),
phrases AS (
  SELECT *, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS phrase
  FROM lines WHERE line <> '' AND NOT starts_with(line, '<')
),
phrase_tokens AS (SELECT *, {duckdb_tokens('phrase')} AS toks FROM phrases),
words AS (SELECT * EXCLUDE (token), {duckdb_lower('token')} AS word FROM (SELECT * EXCLUDE (toks), unnest(toks) AS token FROM phrase_tokens)),
word_counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word),
phrase_sizes AS (SELECT DISTINCT phrase, {duckdb_utf16_length('phrase')} AS size FROM phrases)
"""


STREAM_SOURCE_SQL = "WITH " + _RECORDS_SQL + "SELECT * FROM records WHERE topic = 'play-lines'"

STREAM_DEDUP_RECORDS_SQL = "WITH " + _RECORDS_SQL + 'SELECT topic, partition, "offset", key, value, timestamp FROM records'

STREAM_PHRASE_SIZES_SQL = record_words_sql() + "SELECT phrase, size FROM phrase_sizes"

STREAM_WORD_SIZES_SQL = record_words_sql() + f"SELECT word, {duckdb_utf16_length('word')} AS size FROM word_counts"

STREAM_WORD_COUNTS_SQL = record_words_sql() + "SELECT word, count FROM word_counts"

STREAM_CORPUS_JOB_SQL = record_words_sql() + f"""
SELECT 'phrase_size' AS table_name, phrase AS key, size::BIGINT AS value FROM phrase_sizes
UNION ALL SELECT 'word_size', word, {duckdb_utf16_length('word')}::BIGINT FROM word_counts
UNION ALL SELECT 'word_count', word, count FROM word_counts
"""

STREAM_CORPUS_STATS_SQL = record_words_sql() + """
SELECT (SELECT count(*) FROM lines)::BIGINT AS records,
       (SELECT count(*) FROM phrases)::BIGINT AS processed_lines,
       (SELECT coalesce(sum(len(toks)), 0) FROM phrase_tokens)::BIGINT AS word_count
"""

STREAM_TOP_COMMON_WORDS_SQL = record_words_sql() + """
SELECT (row_number() OVER (ORDER BY count DESC, encode(word)))::INTEGER AS rank, word, count
FROM word_counts ORDER BY count DESC, encode(word) LIMIT 5
"""


def _seeded_sql(where: str) -> str:
    return record_words_sql(where) + f"""
, run_rows AS (
  SELECT 'phrase_size' AS table_name, phrase AS key, size::BIGINT AS value FROM phrase_sizes
  UNION ALL SELECT 'word_size', word, {duckdb_utf16_length('word')}::BIGINT FROM word_counts
  UNION ALL SELECT 'word_count', w.word, (w.count + coalesce(s.count, 0))::BIGINT
    FROM word_counts w LEFT JOIN word_count_store s USING (word)
),
stored AS (
  SELECT 'phrase_size' AS table_name, phrase AS key, size::BIGINT AS value FROM phrase_size_store
  UNION ALL SELECT 'word_size', word, size::BIGINT FROM word_size_store
  UNION ALL SELECT 'word_count', word, count FROM word_count_store
)
SELECT * FROM run_rows
UNION ALL SELECT s.* FROM stored s ANTI JOIN run_rows r USING (table_name, key)
"""


STREAM_JOB_SEEDED_FROM_STORE_SQL = _seeded_sql("")

STREAM_RESTART_FROM_OFFSETS_SQL = _seeded_sql(
    """AND "offset" >= coalesce((SELECT min(o.next_offset) FROM stream_offsets o
                                 WHERE o.topic = records.topic AND o.partition = records.partition), -9223372036854775808)"""
)

RECORD_LINES_SQL = "WITH " + _RECORDS_SQL + f"""
SELECT partition, "offset", {duckdb_utf8_repair('value')} AS line FROM records WHERE topic = 'play-lines' AND value IS NOT NULL
"""

STREAM_DAILY_WORD_COUNTS_SQL = record_words_sql() + """
SELECT (timezone('UTC', timestamp))::DATE AS day, word, count(*)::BIGINT AS count FROM words GROUP BY ALL
"""

STREAM_MICRO_BATCH_TOP_LISTS_SQL = record_words_sql() + f"""
, taken AS (
  SELECT batch_id, l.partition, l."offset" FROM lines l JOIN stream_batches b
  ON b.topic = l.topic AND b.partition = l.partition AND l."offset" >= b.from_offset AND l."offset" < b.until_offset
),
batch_words AS (SELECT batch_id, word, count(*) AS n FROM words JOIN taken USING (partition, "offset") GROUP BY ALL),
items AS (
  SELECT DISTINCT batch_id, 'longest_phrases' AS list, phrase AS item, {duckdb_utf16_length('phrase')}::BIGINT AS value
  FROM phrases JOIN taken USING (partition, "offset")
  UNION ALL SELECT batch_id, 'longest_words', word, {duckdb_utf16_length('word')} FROM batch_words
  UNION ALL SELECT batch_id, 'common_words', word, n FROM batch_words
)
SELECT batch_id, list, (row_number() OVER (PARTITION BY batch_id, list ORDER BY value DESC, encode(item)))::INTEGER AS rank, item, value
FROM items QUALIFY rank <= 5
"""

STREAM_LATE_RECORDS_SQL = "WITH " + _RECORDS_SQL + """
, keyed AS (SELECT DISTINCT topic, partition, "offset", epoch_us(timestamp) AS ts FROM records),
prev AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM keyed
)
SELECT topic, partition, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE prev_max - ts > 3600000000)::BIGINT AS late_records,
       coalesce(max(floor((prev_max - ts) / 1000000)) FILTER (WHERE prev_max - ts > 3600000000), 0)::BIGINT
         AS max_lateness_seconds
FROM prev GROUP BY topic, partition
"""

STREAM_BACKLOG_PER_PARTITION_SQL = "WITH " + _RECORDS_SQL + """
, keys AS (SELECT DISTINCT topic, partition, "offset" FROM records),
committed AS (SELECT topic, partition, min(next_offset) AS next_offset FROM stream_offsets GROUP BY ALL)
SELECT k.topic, k.partition, c.next_offset,
       count(*) FILTER (WHERE c.next_offset IS NULL OR k."offset" >= c.next_offset)::BIGINT AS backlog,
       count(*) FILTER (WHERE c.next_offset IS NOT NULL AND k."offset" < c.next_offset)::BIGINT AS processed
FROM keys k LEFT JOIN committed c USING (topic, partition)
GROUP BY k.topic, k.partition, c.next_offset
"""

CORPUS_THEN_TOPIC_JOB_SQL = f"""
SELECT table_name, key, (CASE WHEN table_name = 'word_count' THEN sum(value) ELSE max(value) END)::BIGINT AS value
FROM (SELECT * FROM ({BATCH_CORPUS_JOB_SQL}) UNION ALL SELECT * FROM ({STREAM_CORPUS_JOB_SQL}))
WHERE table_name <> 'stats' GROUP BY table_name, key
UNION ALL
SELECT 'next_offset', partition::VARCHAR, (max("offset") + 1)::BIGINT FROM topic_records WHERE topic = 'play-lines' GROUP BY partition
"""
