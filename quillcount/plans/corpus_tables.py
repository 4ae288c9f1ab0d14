"""Corpus queries over a table folder holding ``corpus_lines`` and ``corpus_files``.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; nothing
is collected. The cleaning rules are shared: lines of hidden files are
skipped, repeated ``(file_path, line_no)`` rows count once, a leading
byte-order mark and one trailing CR are removed; a line is kept when it is
non-empty and does not start with '<'; its phrase is the line trimmed of
characters up to U+0020; words are the lower-cased tokens of the ordered
ten-delimiter split, empty tokens included.

Each query also has a DuckDB statement (``*_SQL``) stating the same result
independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.functions.text import (
    DELIMITERS,
    is_hidden_path,
    ltrim_controls,
    to_word,
    tokens,
    trim_phrase,
    utf16_length,
)
from quillcount.operators import corpus as ops
from quillcount.operators.ranking import dense_ids, top_k, top_k_per_group
from quillcount.sources.corpus import clean_corpus_lines, count_listed_files, read_table

DEFAULT_TOP_SIZE = 5


# ---------------------------------------------------------------- building blocks


def corpus_lines(spark: SparkSession, tables_dir: str, kept_only: bool = False, dedup: bool = True) -> DataFrame:
    return clean_corpus_lines(read_table(spark, tables_dir, "corpus_lines"), kept_only=kept_only, dedup=dedup)


def corpus_phrases(spark: SparkSession, tables_dir: str, keys: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Phrases of kept corpus lines, with the requested key columns.

    ``dedup=False`` keeps repeated lines; only set-valued questions (which
    phrases, which words, a maximum) may use it.
    """
    lines = corpus_lines(spark, tables_dir, kept_only=True, dedup=dedup)
    return ops.trim_lines(lines, keys=list(keys or []))


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus words; repeated lines add nothing, so they are not removed first."""
    return ops.words(corpus_phrases(spark, tables_dir, dedup=False)).select("word").distinct()


def corpus_word_counts(spark: SparkSession, tables_dir: str, keep_empty: bool = True) -> DataFrame:
    return ops.word_counts(ops.words(corpus_phrases(spark, tables_dir), keep_empty=keep_empty))


def top_lists_from_items(items: DataFrame, k: int, keys: list[str] | None = None) -> DataFrame:
    """The three top-k lists as ``(list, rank, item, value)`` from keyed items, optionally per ``keys``.

    All three lists come out of one ``row_number() <= k`` window per list,
    limited inside each task before its small shuffle.
    """
    keys = list(keys or [])
    ranked = top_k_per_group(ops.list_rows(items, keys), [*keys, "list"], [F.desc("value"), F.asc("item")], k)
    return ranked.select(*keys, "list", "rank", "item", "value")


def top_lists(phrase_sizes: DataFrame, word_counts: DataFrame, k: int) -> DataFrame:
    """The three top-k lists from a phrase-size table and a word-count table."""
    items = phrase_sizes.select(
        F.lit("phrase").alias("kind"), F.col("phrase").alias("key"), F.lit(None).cast("bigint").alias("count")
    ).unionByName(word_counts.select(F.lit("word").alias("kind"), F.col("word").alias("key"), F.col("count").cast("bigint")))
    return top_lists_from_items(items, k)


# ---------------------------------------------------------------- scans and line operators


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every non-hidden file once, unfiltered and untrimmed."""
    return corpus_lines(spark, tables_dir)


def count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a corpus run processes, from the folder listing; empty files count."""
    return count_listed_files(read_table(spark, tables_dir, "corpus_files"))


def filter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines the filter keeps, unchanged."""
    return corpus_lines(spark, tables_dir, kept_only=True)


def trim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept corpus lines as phrases, keyed by file and line number."""
    return corpus_phrases(spark, tables_dir, keys=["file_path", "line_no"])


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every phrase with their 1-based position; case kept."""
    return ops.tokenize(corpus_phrases(spark, tables_dir, keys=["file_path", "line_no"]), ["file_path", "line_no"])


def normalize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens lower-cased into words, keyed like ``tokenize``."""
    return ops.normalize_words(tokenize(spark, tables_dir))


# ---------------------------------------------------------------- the three tables and totals


def phrase_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phrases with their sizes; the distinct absorbs repeated lines."""
    return ops.phrase_sizes(corpus_phrases(spark, tables_dir, dedup=False))


def word_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words with their sizes; the distinct absorbs repeated lines."""
    return ops.word_sizes(corpus_vocabulary(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_word_counts(spark, tables_dir)


def word_counts_without_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in the tokenizer's non-empty mode."""
    return corpus_word_counts(spark, tables_dir, keep_empty=False)


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: files processed (from the listing), kept lines and tokens.

    Two single-row aggregates are combined by a union and a sum rather than
    a join.
    """
    files = count_files(spark, tables_dir).select(
        "files_processed", F.lit(0).cast("bigint").alias("processed_lines"), F.lit(0).cast("bigint").alias("word_count")
    )
    totals = ops.line_totals(corpus_phrases(spark, tables_dir)).select(
        F.lit(0).cast("bigint").alias("files_processed"), "processed_lines", "word_count"
    )
    return files.unionByName(totals).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("files_processed", "processed_lines", "word_count")]
    )


# ---------------------------------------------------------------- top lists


def top_longest_phrases(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_SIZE) -> DataFrame:
    return top_k(phrase_sizes(spark, tables_dir), [F.desc("size"), F.asc("phrase")], k).select("rank", "phrase", "size")


def top_longest_words(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_SIZE) -> DataFrame:
    return top_k(word_sizes(spark, tables_dir), [F.desc("size"), F.asc("word")], k).select("rank", "word", "size")


def top_common_words(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_SIZE) -> DataFrame:
    return top_k(word_counts(spark, tables_dir), [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def top_lists_report(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_SIZE) -> DataFrame:
    """Longest phrases, longest words and commonest words, k = 5 each."""
    return top_lists_from_items(ops.keyed_items(corpus_phrases(spark, tables_dir)), k)


def corpus_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The three top lists with a caller-chosen k (20 by default)."""
    return top_lists_report(spark, tables_dir, k)


# ---------------------------------------------------------------- per-file and per-collection views


def word_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    phrases = corpus_phrases(spark, tables_dir, keys=["file_path"])
    return ops.word_counts(ops.words(phrases, keys=["file_path"]), keys=["file_path"])


def file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed non-hidden file: kept lines, tokens, vocabulary and longest phrase.

    Each phrase and its tokens go through one ``posexplode``: the phrase row
    carries its size, token rows their word. A first aggregation per
    ``(file, kind, word)`` gives per-file word counts and line totals, a
    second folds them per file. Both combine partially before their
    shuffles, so one huge file costs no more than many small ones.
    """
    phrases = corpus_phrases(spark, tables_dir, keys=["file_path"])
    exploded = phrases.select(
        "file_path", F.posexplode(F.concat(F.array(F.col("phrase")), tokens(F.col("phrase")))).alias("pos", "item")
    )
    is_line = F.col("pos") == 0
    per_key = exploded.select(
        "file_path",
        is_line.alias("is_line"),
        F.when(~is_line, to_word(F.col("item"))).alias("word"),
        F.when(is_line, utf16_length(F.col("item"))).alias("size"),
    ).groupBy("file_path", "is_line", "word").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("max_size"))
    per_file = per_key.groupBy("file_path").agg(
        F.sum(F.when(F.col("is_line"), F.col("n"))).alias("processed_lines"),
        F.sum(F.when(~F.col("is_line"), F.col("n"))).alias("word_count"),
        F.count(F.when(~F.col("is_line"), 1)).alias("distinct_words"),
        F.max(F.when(F.col("is_line"), F.col("max_size"))).alias("max_phrase_size"),
    )
    listing = read_table(spark, tables_dir, "corpus_files").select("file_path").where(
        ~is_hidden_path(F.col("file_path"))
    )
    joined = listing.join(per_file, "file_path", "left")
    return joined.select(
        "file_path",
        F.coalesce("processed_lines", F.lit(0)).cast("bigint").alias("processed_lines"),
        F.coalesce("word_count", F.lit(0)).cast("bigint").alias("word_count"),
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        F.col("max_phrase_size").cast("int").alias("max_phrase_size"),
    )


def collection_of(path_col: str = "file_path"):
    """The folder right under ``corpus/`` in a corpus file path."""
    return F.regexp_extract(F.col(path_col), r"(?:^|/)corpus/([^/]*)/", 1)


def top_common_words_per_collection(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_SIZE) -> DataFrame:
    phrases = corpus_phrases(spark, tables_dir, keys=["file_path"]).select(
        collection_of().alias("collection"), "phrase"
    )
    counts = ops.word_counts(ops.words(phrases, keys=["collection"]), keys=["collection"])
    ranked = top_k_per_group(counts, ["collection"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("collection", "rank", "word", "count")


def collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection folder: listed files, kept lines, tokens and vocabulary size.

    One pass over the phrases: each phrase and its tokens are exploded once,
    counted per ``(collection, kind, word)`` and folded per collection.
    """
    phrases = corpus_phrases(spark, tables_dir, keys=["file_path"]).select(collection_of().alias("collection"), "phrase")
    exploded = phrases.select(
        "collection", F.posexplode(F.concat(F.array(F.col("phrase")), tokens(F.col("phrase")))).alias("pos", "item")
    )
    is_line = F.col("pos") == 0
    per_key = exploded.select(
        "collection", is_line.alias("is_line"), F.when(~is_line, to_word(F.col("item"))).alias("word")
    ).groupBy("collection", "is_line", "word").agg(F.count(F.lit(1)).alias("n"))
    per_collection = per_key.groupBy("collection").agg(
        F.sum(F.when(F.col("is_line"), F.col("n"))).alias("processed_lines"),
        F.sum(F.when(~F.col("is_line"), F.col("n"))).alias("word_count"),
        F.count(F.when(~F.col("is_line"), 1)).alias("distinct_words"),
    )
    listed = (
        read_table(spark, tables_dir, "corpus_files")
        .where(~is_hidden_path(F.col("file_path")))
        .groupBy(collection_of().alias("collection"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("files"))
    )
    joined = listed.join(per_collection, "collection", "left")
    return joined.select(
        "collection",
        "files",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("processed_lines", "word_count", "distinct_words")],
    )


def longest_phrase_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's longest phrase, ties broken by the smaller phrase.

    ``min(struct(-size, phrase))`` is an ordinary aggregate, so each task
    sends one candidate per file to the shuffle.
    """
    phrases = corpus_phrases(spark, tables_dir, keys=["file_path"], dedup=False)
    best = phrases.groupBy("file_path").agg(
        F.min(F.struct((-utf16_length(F.col("phrase"))).alias("neg_size"), F.col("phrase"))).alias("best")
    )
    return best.select("file_path", F.col("best.phrase").alias("phrase"), (-F.col("best.neg_size")).cast("int").alias("size"))


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases on two or more corpus lines, with their line and file counts."""
    phrases = corpus_phrases(spark, tables_dir, keys=["file_path"])
    per_file = phrases.groupBy("phrase", "file_path").agg(F.count(F.lit(1)).alias("n"))
    per_phrase = per_file.groupBy("phrase").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).cast("bigint").alias("files")
    )
    return per_phrase.where(F.col("lines") >= 2)


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = word_counts(spark, tables_dir)
    return (
        counts.select(utf16_length(F.col("word")).alias("size"), "count")
        .groupBy("size")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_words"), F.sum("count").cast("bigint").alias("occurrences"))
    )


def phrase_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_phrase = corpus_phrases(spark, tables_dir).groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_phrase.select(utf16_length(F.col("phrase")).alias("size"), "n")
        .groupBy("size")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_phrases"), F.sum("n").cast("bigint").alias("lines"))
    )


def hapax_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(spark, tables_dir).where(F.col("count") == 1).select("word")


def word_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense word ids 1..N by descending count, then ascending word."""
    counts = word_counts(spark, tables_dir)
    return dense_ids(counts, [F.desc("count"), F.asc("word")], "word_id").select("word_id", "word", "count")


def markup_line_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markup lines and whether the filter drops them or keeps them as phrases."""
    lines = corpus_lines(spark, tables_dir)
    lead_trimmed = ltrim_controls(F.col("line"))
    markup = lines.where(lead_trimmed.startswith("<")).select(
        trim_phrase(F.col("line")).alias("markup"), F.col("line").startswith("<").alias("dropped")
    )
    return markup.groupBy("markup", "dropped").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def empty_token_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct phrases whose split yields empty tokens, and how many.

    Phrases are deduplicated before splitting.
    """
    distinct = corpus_phrases(spark, tables_dir, dedup=False).select("phrase").distinct()
    n_empty = F.size(F.filter(tokens(F.col("phrase")), lambda t: t == "")).cast("int")
    return distinct.select("phrase", n_empty.alias("empty_tokens")).where(F.col("empty_tokens") > 0)


# ---------------------------------------------------------------- DuckDB statements of the same results


def duckdb_tokens(expr: str) -> str:
    """DuckDB expression splitting ``expr`` by each delimiter in turn."""
    x = f"[{expr}]"
    for d in DELIMITERS:
        q = d.replace("'", "''")
        x = (
            f"flatten(list_transform({x}, lambda t: CASE WHEN t = '' THEN [''] "
            f"WHEN rtrim(t, '{q}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim(t, '{q}'), '{q}') END))"
        )
    return x


def duckdb_lower(expr: str) -> str:
    """DuckDB lower-casing aligned with the JVM's full case mapping.

    A capital sigma ending a cased word becomes a final sigma and a dotted
    capital I becomes i with a combining dot, as in Java's lower-casing.
    """
    final_sigma = (
        f"regexp_replace({expr}, '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])\\x{{03A3}}($|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])', "
        "'\\1\u03c2\\2', 'g')"
    )
    return f"lower(replace({final_sigma}, '\u0130', 'i' || chr(775)))"


def duckdb_utf16_length(expr: str) -> str:
    return f"(length({expr}) + len(regexp_extract_all({expr}, '[\\x{{10000}}-\\x{{10FFFF}}]')))::INTEGER"


CORPUS_CTES_SQL = f"""
WITH corpus AS (
  SELECT DISTINCT file_path, line_no,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS line
  FROM corpus_lines
  WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')
),
kept AS (SELECT * FROM corpus WHERE line <> '' AND NOT starts_with(line, '<')),
phrases AS (
  SELECT file_path, line_no, line,
         regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS phrase
  FROM kept
),
phrase_tokens AS (SELECT file_path, line_no, phrase, {duckdb_tokens('phrase')} AS toks FROM phrases),
words AS (SELECT file_path, line_no, {duckdb_lower('token')} AS word FROM (SELECT file_path, line_no, unnest(toks) AS token FROM phrase_tokens)),
word_counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word),
phrase_sizes AS (SELECT DISTINCT phrase, {duckdb_utf16_length('phrase')} AS size FROM phrases)
"""

SCAN_LINES_SQL = CORPUS_CTES_SQL + "SELECT file_path, line_no, line FROM corpus"

COUNT_FILES_SQL = """
SELECT count(*)::BIGINT AS files_processed FROM corpus_files
WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')
"""

FILTER_LINES_SQL = CORPUS_CTES_SQL + "SELECT file_path, line_no, line FROM kept"

TRIM_LINES_SQL = CORPUS_CTES_SQL + "SELECT file_path, line_no, phrase FROM phrases"

TOKENIZE_SQL = CORPUS_CTES_SQL + """
SELECT file_path, line_no, generate_subscripts(toks, 1)::INTEGER AS pos, unnest(toks) AS token FROM phrase_tokens
"""

NORMALIZE_WORDS_SQL = CORPUS_CTES_SQL + f"""
SELECT file_path, line_no, pos, {duckdb_lower('token')} AS word FROM (
  SELECT file_path, line_no, generate_subscripts(toks, 1)::INTEGER AS pos, unnest(toks) AS token FROM phrase_tokens
)
"""

PHRASE_SIZES_SQL = CORPUS_CTES_SQL + "SELECT phrase, size FROM phrase_sizes"

WORD_SIZES_SQL = CORPUS_CTES_SQL + f"SELECT word, {duckdb_utf16_length('word')} AS size FROM word_counts"

WORD_COUNTS_SQL = CORPUS_CTES_SQL + "SELECT word, count FROM word_counts"

WORD_COUNTS_WITHOUT_EMPTY_SQL = CORPUS_CTES_SQL + "SELECT word, count FROM word_counts WHERE word <> ''"

CORPUS_STATS_SQL = CORPUS_CTES_SQL + """
SELECT (SELECT count(*) FROM corpus_files WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$'))::BIGINT AS files_processed,
       (SELECT count(*) FROM phrases)::BIGINT AS processed_lines,
       (SELECT coalesce(sum(len(toks)), 0) FROM phrase_tokens)::BIGINT AS word_count
"""

TOP_LONGEST_PHRASES_SQL = CORPUS_CTES_SQL + """
SELECT (row_number() OVER (ORDER BY size DESC, encode(phrase) ASC))::INTEGER AS rank, phrase, size
FROM phrase_sizes ORDER BY size DESC, encode(phrase) ASC LIMIT 5
"""

TOP_LONGEST_WORDS_SQL = CORPUS_CTES_SQL + f"""
SELECT (row_number() OVER (ORDER BY size DESC, encode(word) ASC))::INTEGER AS rank, word, size
FROM (SELECT word, {duckdb_utf16_length('word')} AS size FROM word_counts)
ORDER BY size DESC, encode(word) ASC LIMIT 5
"""

TOP_COMMON_WORDS_SQL = CORPUS_CTES_SQL + """
SELECT (row_number() OVER (ORDER BY count DESC, encode(word) ASC))::INTEGER AS rank, word, count
FROM word_counts ORDER BY count DESC, encode(word) ASC LIMIT 5
"""


def duckdb_top_lists_sql(k: int) -> str:
    return CORPUS_CTES_SQL + f"""
, lists AS (
  SELECT 'longest_phrases' AS list, phrase AS item, size::BIGINT AS value,
         row_number() OVER (ORDER BY size DESC, encode(phrase)) AS rank FROM phrase_sizes
  UNION ALL
  SELECT 'longest_words', word, {duckdb_utf16_length('word')}::BIGINT,
         row_number() OVER (ORDER BY {duckdb_utf16_length('word')} DESC, encode(word)) FROM word_counts
  UNION ALL
  SELECT 'common_words', word, count, row_number() OVER (ORDER BY count DESC, encode(word)) FROM word_counts
)
SELECT list, rank::INTEGER AS rank, item, value FROM lists WHERE rank <= {k}
"""


TOP_LISTS_REPORT_SQL = duckdb_top_lists_sql(5)

CORPUS_TOP_K_SQL = duckdb_top_lists_sql(20)

WORD_COUNTS_PER_FILE_SQL = CORPUS_CTES_SQL + """
SELECT file_path, word, count(*)::BIGINT AS count FROM words GROUP BY file_path, word
"""

FILE_STATS_SQL = CORPUS_CTES_SQL + f"""
, per_line AS (
  SELECT file_path, count(*) AS processed_lines, sum(len(toks)) AS word_count,
         max({duckdb_utf16_length('phrase')}) AS max_phrase_size
  FROM phrase_tokens GROUP BY file_path
), per_word AS (SELECT file_path, count(DISTINCT word) AS distinct_words FROM words GROUP BY file_path)
SELECT f.file_path,
       coalesce(l.processed_lines, 0)::BIGINT AS processed_lines,
       coalesce(l.word_count, 0)::BIGINT AS word_count,
       coalesce(w.distinct_words, 0)::BIGINT AS distinct_words,
       l.max_phrase_size::INTEGER AS max_phrase_size
FROM corpus_files f LEFT JOIN per_line l USING (file_path) LEFT JOIN per_word w USING (file_path)
WHERE NOT regexp_matches(f.file_path, '(^|/)[_.][^/]*$')
"""

TOP_COMMON_WORDS_PER_COLLECTION_SQL = CORPUS_CTES_SQL + """
, per_collection AS (
  SELECT regexp_extract(file_path, '(?:^|/)corpus/([^/]*)/', 1) AS collection, word, count(*)::BIGINT AS count
  FROM words GROUP BY ALL
)
SELECT collection, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY count DESC, encode(word)) AS rank FROM per_collection
) WHERE rank <= 5
"""

LONGEST_PHRASE_PER_FILE_SQL = CORPUS_CTES_SQL + f"""
SELECT file_path, phrase, size FROM (
  SELECT file_path, phrase, {duckdb_utf16_length('phrase')} AS size,
         row_number() OVER (PARTITION BY file_path ORDER BY {duckdb_utf16_length('phrase')} DESC, encode(phrase)) AS rn
  FROM phrases
) WHERE rn = 1
"""

REPEATED_PHRASES_SQL = CORPUS_CTES_SQL + """
SELECT phrase, count(*)::BIGINT AS lines, count(DISTINCT file_path)::BIGINT AS files
FROM phrases GROUP BY phrase HAVING count(*) >= 2
"""

WORD_LENGTH_HISTOGRAM_SQL = CORPUS_CTES_SQL + f"""
SELECT {duckdb_utf16_length('word')} AS size, count(*)::BIGINT AS distinct_words, sum(count)::BIGINT AS occurrences
FROM word_counts GROUP BY 1
"""

PHRASE_LENGTH_HISTOGRAM_SQL = CORPUS_CTES_SQL + f"""
SELECT size, count(*)::BIGINT AS distinct_phrases, sum(n)::BIGINT AS lines FROM (
  SELECT phrase, {duckdb_utf16_length('phrase')} AS size, count(*) AS n FROM phrases GROUP BY phrase
) GROUP BY size
"""

HAPAX_WORDS_SQL = CORPUS_CTES_SQL + "SELECT word FROM word_counts WHERE count = 1"

WORD_DICTIONARY_SQL = CORPUS_CTES_SQL + """
SELECT (row_number() OVER (ORDER BY count DESC, encode(word)))::BIGINT AS word_id, word, count FROM word_counts
"""

MARKUP_LINE_INVENTORY_SQL = CORPUS_CTES_SQL + """
SELECT regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS markup,
       starts_with(line, '<') AS dropped, count(*)::BIGINT AS lines
FROM corpus WHERE starts_with(regexp_replace(line, '^[\\x00-\\x20]+', ''), '<')
GROUP BY ALL
"""

EMPTY_TOKEN_PHRASES_SQL = CORPUS_CTES_SQL + """
SELECT phrase, len(list_filter(toks, lambda t: t = ''))::INTEGER AS empty_tokens
FROM (SELECT DISTINCT phrase, toks FROM phrase_tokens)
WHERE len(list_filter(toks, lambda t: t = '')) > 0
"""

COLLECTION_STATS_SQL = CORPUS_CTES_SQL + """
, listed AS (
  SELECT regexp_extract(file_path, '(?:^|/)corpus/([^/]*)/', 1) AS collection, count(*) AS files
  FROM corpus_files WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$') GROUP BY 1
),
lines AS (
  SELECT regexp_extract(file_path, '(?:^|/)corpus/([^/]*)/', 1) AS collection,
         count(*) AS processed_lines, sum(len(toks)) AS word_count
  FROM phrase_tokens GROUP BY 1
),
vocab AS (
  SELECT regexp_extract(file_path, '(?:^|/)corpus/([^/]*)/', 1) AS collection, count(DISTINCT word) AS distinct_words
  FROM words GROUP BY 1
)
SELECT l.collection, l.files::BIGINT AS files, coalesce(n.processed_lines, 0)::BIGINT AS processed_lines,
       coalesce(n.word_count, 0)::BIGINT AS word_count, coalesce(v.distinct_words, 0)::BIGINT AS distinct_words
FROM listed l LEFT JOIN lines n USING (collection) LEFT JOIN vocab v USING (collection)
"""
