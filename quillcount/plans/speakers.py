"""Per-speaker statistics from the speech markup of the play corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcount.operators import centrality
from quillcount.operators import corpus as ops
from quillcount.operators.ranking import top_k_per_group
from quillcount.operators.speeches import speaker_lines
from quillcount.plans.corpus_tables import corpus_lines, duckdb_lower, duckdb_tokens


def speaker_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per speaker: speeches opened and spoken lines attributed, in one aggregation."""
    rows = speaker_lines(corpus_lines(spark, tables_dir, dedup=False))
    return rows.groupBy("speaker").agg(
        F.count(F.when(F.col("opening"), 1)).cast("bigint").alias("speeches"),
        F.count(F.when(~F.col("opening"), 1)).cast("bigint").alias("lines"),
    )


def speaker_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per speaker over the lines the markup attributes."""
    spoken = speaker_lines(corpus_lines(spark, tables_dir, dedup=False)).where(~F.col("opening"))
    return ops.word_counts(ops.words(spoken, keys=["speaker"]), keys=["speaker"])


def speaker_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each speaker's five commonest words, ties by ascending word.

    The per-group limit runs inside each task before the shuffle by speaker,
    so a speaker with a large share of all lines is not gathered whole.
    """
    counts = speaker_word_counts(spark, tables_dir)
    ranked = top_k_per_group(counts, ["speaker"], [F.desc("count"), F.asc("word")], k)
    return ranked.select("speaker", "rank", "word", "count")


def speaker_centrality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who answers others, who is answered, and how central each speaker is to the talk."""
    rows = speaker_lines(corpus_lines(spark, tables_dir, dedup=False))
    return centrality.speaker_centrality(rows.where("opening").select("file_path", "line_no", "speaker"))


# ---------------------------------------------------------------- DuckDB statements of the same results

_SPEAKER_CTES_SQL = f"""
WITH corpus AS (
  SELECT DISTINCT file_path, line_no,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '\\r$', '') AS line
  FROM corpus_lines
  WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$')
),
marked AS (
  SELECT *, regexp_extract(line, '^<([^<>\\t/]+)>\\t<[0-9]+%>$', 1) AS opener,
         regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS phrase
  FROM corpus
),
events AS (
  SELECT *,
    CASE WHEN opener <> '' THEN {{'n': line_no, 'opens': true, 'speaker': opener}}
         WHEN starts_with(line, '</') THEN {{'n': line_no, 'opens': false, 'speaker': NULL}} END AS ev
  FROM marked
),
latest AS (
  SELECT *, max(ev) OVER (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_ev
  FROM events
),
attributed AS (
  SELECT file_path, line_no, last_ev.speaker AS speaker, phrase FROM latest
  WHERE ev IS NULL AND line <> '' AND NOT starts_with(line, '<') AND NOT starts_with(phrase, '<')
    AND last_ev IS NOT NULL AND last_ev.opens
)
"""

SPEAKER_LINE_COUNTS_SQL = _SPEAKER_CTES_SQL + """
SELECT speaker, coalesce(s.speeches, 0)::BIGINT AS speeches, coalesce(l.lines, 0)::BIGINT AS lines
FROM (SELECT opener AS speaker, count(*) AS speeches FROM marked WHERE opener <> '' GROUP BY 1) s
FULL OUTER JOIN (SELECT speaker, count(*) AS lines FROM attributed GROUP BY 1) l USING (speaker)
"""

SPEAKER_WORD_COUNTS_SQL = _SPEAKER_CTES_SQL + f"""
SELECT speaker, word, count(*)::BIGINT AS count FROM (
  SELECT speaker, {duckdb_lower('token')} AS word FROM (
    SELECT speaker, unnest({duckdb_tokens('phrase')}) AS token FROM attributed
  )
) GROUP BY speaker, word
"""

SPEAKER_TOP_WORDS_SQL = _SPEAKER_CTES_SQL + f"""
, counts AS (
  SELECT speaker, word, count(*)::BIGINT AS count FROM (
    SELECT speaker, {duckdb_lower('token')} AS word FROM (
      SELECT speaker, unnest({duckdb_tokens('phrase')}) AS token FROM attributed
    )
  ) GROUP BY speaker, word
)
SELECT speaker, rank::INTEGER AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY speaker ORDER BY count DESC, encode(word)) AS rank FROM counts
) WHERE rank <= 5
"""

#: How often each speaker answers another; the scores solve a linear system and have no statement.
SPEAKER_ANSWERS_SQL = _SPEAKER_CTES_SQL + """
, speeches AS (
  SELECT opener AS speaker, lag(opener) OVER (PARTITION BY file_path ORDER BY line_no) AS answered FROM marked WHERE opener <> ''
)
SELECT speaker, answered, count(*)::BIGINT AS count FROM speeches WHERE answered <> speaker GROUP BY ALL
"""
