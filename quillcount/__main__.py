"""Command-line runs of the batch and streaming corpus jobs.

    python -m quillcount batch --files-path 'plays/*.txt' --store-dir hdfs:///stats/plays
    python -m quillcount stream --bootstrap-servers host:9092 --topic play-lines \\
        --batch-duration-ms 1000 --store-dir hdfs:///stats/plays --checkpoint-dir hdfs:///ck/plays

The batch run prints its statistics and the three top-k lists; the stream
run keeps the tables current until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from quillcount.operators.requests import DEFAULT_CACHE_LEVEL, DEFAULT_TOP_SIZE
from quillcount.plans.batch_job import PHRASE_SIZE, WORD_COUNT, read_store_tables, run_corpus_folder
from quillcount.plans.corpus_tables import top_lists
from quillcount.session import build_session
from quillcount.streaming.corpus_job import start_corpus_stream, stored_positions
from quillcount.streaming.sources import from_positions, kafka_stream


def _batch(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    stats = run_corpus_folder(spark, args.files_path, args.store_dir, args.cache_level)
    print(f"files processed: {stats.files_processed}")
    print(f"processed lines: {stats.processed_lines}")
    print(f"words: {stats.word_count}")
    tables = read_store_tables(spark, args.store_dir)
    lists = top_lists(tables[PHRASE_SIZE], tables[WORD_COUNT], args.top_size)
    for row in lists.orderBy("list", "rank").collect():
        print(f"{row.list}\t{row.rank}\t{row.value}\t{row.item}")


def _stream(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    reached = stored_positions(spark, args.store_dir).where(F.col("topic") == args.topic)
    if args.starting_offsets or reached.isEmpty():
        records = kafka_stream(spark, args.bootstrap_servers, args.topic, args.starting_offsets or "latest")
    else:
        # The topic itself knows its partitions, also idle and new ones; what the store has already is left out.
        records = from_positions(kafka_stream(spark, args.bootstrap_servers, args.topic, "earliest"), reached)
    # The Kafka source delivers each offset once per checkpointed query, so no
    # deduplication state is kept.
    job = start_corpus_stream(
        spark,
        records,
        args.topic,
        args.store_dir,
        args.checkpoint_dir,
        trigger_interval_ms=args.batch_duration_ms,
        deduplicate=False,
    )
    job.await_termination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quillcount", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch", help="build the tables from a folder of text files")
    batch.add_argument("--files-path", required=True, help="folder or glob of text files")
    batch.add_argument("--store-dir", required=True, help="folder of the keyed tables")
    batch.add_argument("--top-size", type=int, default=DEFAULT_TOP_SIZE)
    batch.add_argument("--cache-level", default=DEFAULT_CACHE_LEVEL)
    batch.set_defaults(run=_batch)

    stream = sub.add_parser("stream", help="keep the tables current from a Kafka topic")
    stream.add_argument("--bootstrap-servers", required=True)
    stream.add_argument("--topic", required=True)
    stream.add_argument("--batch-duration-ms", type=int, required=True)
    stream.add_argument("--starting-offsets", help="default: the positions stored with the tables, else latest")
    stream.add_argument("--store-dir", required=True)
    stream.add_argument("--checkpoint-dir", required=True)
    stream.set_defaults(run=_stream)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
