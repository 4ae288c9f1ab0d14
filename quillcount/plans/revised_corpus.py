"""Questions about the corpus as it stands after the revisions of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillcount.operators import corpus as ops
from quillcount.operators import misspellings
from quillcount.operators import shared_passages as passages
from quillcount.operators.editions import edition_changes as changes_of
from quillcount.operators.revisions import revised_lines
from quillcount.plans.corpus_tables import CORPUS_CTES_SQL
from quillcount.sources.corpus import clean_corpus_lines, read_table


def revised_phrases(spark: SparkSession, tables_dir: str, dedup: bool = True) -> DataFrame:
    """``(file_path, line_no, phrase)`` of the kept lines after all revisions; without ``dedup`` lines read twice are repeated."""
    lines = revised_lines(read_table(spark, tables_dir, "corpus_lines"), read_table(spark, tables_dir, "file_revisions"))
    return ops.trim_lines(clean_corpus_lines(lines, kept_only=True, dedup=dedup), keys=["file_path", "line_no"])


def likely_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare words of the revised corpus that are one slip away from a word at least 100 times as common."""
    words = ops.words(revised_phrases(spark, tables_dir).select("phrase"), keep_empty=False)
    return misspellings.likely_misspellings(ops.word_counts(words))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 12 words or more that two or more files of the revised corpus hold, as long as they go."""
    return passages.shared_passages(revised_phrases(spark, tables_dir, dedup=False))


def edition_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases that each new edition of a file kept, moved, added and removed."""
    return changes_of(read_table(spark, tables_dir, "corpus_lines"), read_table(spark, tables_dir, "file_revisions"))


#: The shared statements over the revised lines instead of the first edition.
REVISED_CTES_SQL = """
WITH last_revisions AS (
  SELECT file_path, lines FROM file_revisions
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised_lines AS (
  SELECT file_path, line_no, line FROM corpus_lines WHERE file_path NOT IN (SELECT file_path FROM last_revisions)
  UNION ALL
  SELECT file_path, line_no, line FROM (
    SELECT file_path, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line FROM last_revisions
  ) WHERE line IS NOT NULL
),""" + CORPUS_CTES_SQL.replace("FROM corpus_lines", "FROM revised_lines").replace("WITH corpus", " corpus", 1)

LIKELY_MISSPELLINGS_SQL = REVISED_CTES_SQL + """
, long_words AS (SELECT word, count, string_split(word, '') AS c FROM word_counts WHERE length(word) >= 4),
pairs AS (
  SELECT r.word, r.count, m.word AS model, m.count AS model_count, r.c AS a, m.c AS b,
         list_filter(range(1, least(len(r.c), len(m.c)) + 1), lambda i: r.c[i] <> m.c[i])[1] AS d
  FROM long_words r JOIN long_words m ON m.count >= 100 * r.count AND abs(len(r.c) - len(m.c)) <= 1
),
placed AS (SELECT * EXCLUDE (d), coalesce(d, least(len(a), len(b)) + 1) AS d FROM pairs)
SELECT word, count, arg_min(model, (-model_count, encode(model))) AS model, max(model_count) AS model_count FROM placed
WHERE (len(a) = len(b) AND (a[d + 1:] = b[d + 1:] OR (a[d] = b[d + 1] AND a[d + 1] = b[d] AND a[d + 2:] = b[d + 2:])))
   OR (len(a) = len(b) + 1 AND a[d + 1:] = b[d:]) OR (len(a) + 1 = len(b) AND a[d:] = b[d + 1:])
GROUP BY word, count
"""
