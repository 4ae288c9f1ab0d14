"""Corpus statistics over document-shaped tables: one text per row.

``documents`` (one row per file), ``pages`` (raw HTML, line by line) and
``conversations`` (chat turns with a speaker role) go through the same
line, phrase and word rules as the play corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.functions.text import split_text_lines
from quillcount.operators import corpus as ops
from quillcount.operators.ranking import top_k
from quillcount.plans.corpus_tables import duckdb_lower, duckdb_tokens
from quillcount.sources.corpus import document_lines, read_table


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    return ops.trim_lines(document_lines(docs, "doc_id", "text"), keys=["doc_id"])


def documents_top_common_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five most common words over all document texts."""
    counts = ops.word_counts(ops.words(document_phrases(spark, tables_dir)))
    return top_k(counts, [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def documents_corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents (each a file, null text included), kept lines and tokens."""
    docs = read_table(spark, tables_dir, "documents")
    files = docs.select(
        F.lit(1).cast("bigint").alias("files_processed"),
        F.lit(0).cast("bigint").alias("processed_lines"),
        F.lit(0).cast("bigint").alias("word_count"),
    )
    totals = ops.line_totals(document_phrases(spark, tables_dir)).select(
        F.lit(0).cast("bigint").alias("files_processed"), "processed_lines", "word_count"
    )
    return files.unionByName(totals).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("files_processed", "processed_lines", "word_count")]
    )


def pages_markup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: lines the filter keeps, markup lines and empty lines.

    Counted within each row from its array of lines, so no shuffle is needed.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "html")
    lines = F.coalesce(split_text_lines(F.col("html")), F.array().cast("array<string>"))

    def count_where(pred):
        return F.size(F.filter(lines, pred)).cast("bigint")

    return pages.select(
        "page_id",
        count_where(lambda ln: (ln != "") & ~ln.startswith("<")).alias("kept_lines"),
        count_where(lambda ln: ln.startswith("<")).alias("markup_lines"),
        count_where(lambda ln: ln == "").alias("empty_lines"),
    )


def conversations_word_counts_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per speaker role; a null role is its own group."""
    turns = read_table(spark, tables_dir, "conversations").select("role", "text")
    phrases = ops.trim_lines(document_lines(turns, "role", "text"), keys=["role"])
    return ops.word_counts(ops.words(phrases, keys=["role"]), keys=["role"])


# ---------------------------------------------------------------- DuckDB statements of the same results


def _lines_sql(table: str, id_col: str, text_col: str, extra: str = "") -> str:
    return f"""
doc_lines AS (
  SELECT {id_col}{extra}, unnest(parts) AS line FROM (
    SELECT {id_col}{extra},
      CASE WHEN {text_col} = '' THEN []::VARCHAR[]
           ELSE regexp_split_to_array(regexp_replace({text_col}, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS parts
    FROM {table} WHERE {text_col} IS NOT NULL
  )
),
phrases AS (
  SELECT {id_col}{extra}, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS phrase
  FROM doc_lines WHERE line <> '' AND NOT starts_with(line, '<')
),
phrase_tokens AS (SELECT *, {duckdb_tokens('phrase')} AS toks FROM phrases),
words AS (SELECT * EXCLUDE (token), {duckdb_lower('token')} AS word FROM (SELECT * EXCLUDE (toks, phrase), unnest(toks) AS token FROM phrase_tokens))
"""


DOCUMENTS_TOP_COMMON_WORDS_SQL = "WITH " + _lines_sql("documents", "doc_id", "text") + """
SELECT (row_number() OVER (ORDER BY count DESC, encode(word)))::INTEGER AS rank, word, count
FROM (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word)
ORDER BY count DESC, encode(word) LIMIT 5
"""

DOCUMENTS_CORPUS_STATS_SQL = "WITH " + _lines_sql("documents", "doc_id", "text") + """
SELECT (SELECT count(*) FROM documents)::BIGINT AS files_processed,
       (SELECT count(*) FROM phrases)::BIGINT AS processed_lines,
       (SELECT coalesce(sum(len(toks)), 0) FROM phrase_tokens)::BIGINT AS word_count
"""

PAGES_MARKUP_LINES_SQL = """
WITH page_lines AS (
  SELECT page_id, unnest(parts) AS line FROM (
    SELECT page_id,
      CASE WHEN html = '' THEN []::VARCHAR[]
           ELSE regexp_split_to_array(regexp_replace(html, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END AS parts
    FROM pages WHERE html IS NOT NULL
  )
)
SELECT p.page_id,
       count(l.line) FILTER (WHERE l.line <> '' AND NOT starts_with(l.line, '<'))::BIGINT AS kept_lines,
       count(l.line) FILTER (WHERE starts_with(l.line, '<'))::BIGINT AS markup_lines,
       count(l.line) FILTER (WHERE l.line = '')::BIGINT AS empty_lines
FROM pages p LEFT JOIN page_lines l USING (page_id)
GROUP BY p.page_id
"""

CONVERSATIONS_WORD_COUNTS_BY_ROLE_SQL = "WITH numbered AS (SELECT row_number() OVER () AS turn_id, role, text FROM conversations), " + _lines_sql(
    "numbered", "turn_id", "text", ", role"
) + """
SELECT role, word, count(*)::BIGINT AS count FROM words GROUP BY role, word
"""
