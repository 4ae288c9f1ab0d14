"""Which words go together, and which words mark a collection out.

Both queries read ``corpus_lines`` by the cleaning rules of
``quillcount.plans.corpus_tables`` and leave empty tokens out. The DuckDB
statements give the same results independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quillcount.functions.text import to_word, tokens
from quillcount.operators import corpus as ops
from quillcount.operators.ranking import top_k_per_group
from quillcount.plans.corpus_tables import CORPUS_CTES_SQL, collection_of, corpus_phrases, duckdb_lower


def neighbour_pairs(phrases: DataFrame) -> DataFrame:
    """``(first_word, second_word, count, score)`` of the words that follow each other in a phrase.

    The score relates a pair's count to how often its words stand first
    and second in any pair: 1 when neither does so without the other. Both
    totals come from the counted pairs and are joined back, so a frequent
    word's pairs are never gathered in one task.
    """
    words = phrases.select(F.transform(tokens(F.col("phrase"), keep_empty=False), to_word).alias("words"))
    n_pairs = F.greatest(F.size("words") - 1, F.lit(0))
    pair = F.explode(F.arrays_zip(F.slice("words", 1, n_pairs).alias("first_word"), F.slice("words", 2, n_pairs).alias("second_word")))
    pairs = words.where(F.size("words") > 1).select(pair.alias("pair")).select(
        F.col("pair")["first_word"].alias("first_word"), F.col("pair")["second_word"].alias("second_word")
    )
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("as_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("as_second"))
    return (
        counts.join(firsts, "first_word")
        .join(seconds, "second_word")
        .select("first_word", "second_word", "count", (F.lit(2.0) * F.col("count") / (F.col("as_first") + F.col("as_second"))).alias("score"))
    )


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of neighbouring words of the corpus, with its count and strength."""
    return neighbour_pairs(corpus_phrases(spark, tables_dir))


def keywords(counts: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` words used far more in each group than elsewhere, by log-likelihood ratio.

    ``counts`` holds ``(group, word, count)``. A word has at most one row per
    group, which bounds its window; the totals per group are a tiny table.
    """
    sizes = counts.groupBy(group).agg(F.sum("count").alias("here"))
    sizes = sizes.crossJoin(sizes.agg(F.sum("here").alias("everywhere"))).select(
        group, "here", (F.col("everywhere") - F.col("here")).alias("elsewhere")
    )
    a, b = F.col("count"), F.col("other_count")
    here, elsewhere = F.col("here"), F.nullif(F.col("elsewhere"), F.lit(0))
    rows = counts.withColumn("other_count", F.sum("count").over(Window.partitionBy("word")) - a).join(sizes, group)
    share = (a + b) / (here + elsewhere)
    others = F.when(b == 0, F.lit(0.0)).otherwise(b * F.ln(F.when(b > 0, b) / (elsewhere * share)))
    scored = rows.where(a / here > b / elsewhere).withColumn("score", 2 * (a * F.ln(a / (here * share)) + others))
    ranked = top_k_per_group(scored, [group], [F.desc("score"), F.asc("word")], k)
    return ranked.select(group, "rank", "word", "count", "other_count", "score")


def collection_keywords(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The 20 words that mark each collection folder out from the rest of the corpus."""
    phrases = corpus_phrases(spark, tables_dir, keys=["file_path"]).select(collection_of().alias("collection"), "phrase")
    words = ops.words(phrases, keys=["collection"], keep_empty=False)
    return keywords(ops.word_counts(words, keys=["collection"]), "collection", k)


WORD_COLLOCATIONS_SQL = CORPUS_CTES_SQL + f"""
, filled AS (SELECT list_filter(toks, lambda t: t <> '') AS toks FROM phrase_tokens),
token_pairs AS (
  SELECT unnest(toks[1:len(toks) - 1]) AS a, unnest(toks[2:len(toks)]) AS b FROM filled WHERE len(toks) > 1
),
pairs AS (
  SELECT {duckdb_lower('a')} AS first_word, {duckdb_lower('b')} AS second_word, count(*)::BIGINT AS count FROM token_pairs GROUP BY ALL
)
SELECT first_word, second_word, count,
       2.0::DOUBLE * count / (sum(count) OVER (PARTITION BY first_word) + sum(count) OVER (PARTITION BY second_word))::DOUBLE AS score
FROM pairs
"""

COLLECTION_KEYWORDS_SQL = CORPUS_CTES_SQL + """
, per_collection AS (
  SELECT regexp_extract(file_path, '(?:^|/)corpus/([^/]*)/', 1) AS collection, word, count(*)::DOUBLE AS a
  FROM words WHERE word <> '' GROUP BY ALL
),
tallied AS (
  SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY collection) AS a_all,
         sum(a) OVER () - sum(a) OVER (PARTITION BY collection) AS b_all
  FROM per_collection
),
scored AS (
  SELECT *, 2 * (a * ln(a / (a_all * ((a + b) / (a_all + b_all))))
                 + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (b_all * ((a + b) / (a_all + b_all)))) END) AS score
  FROM tallied WHERE b_all > 0 AND a / a_all > b / b_all
)
SELECT collection, rank::INTEGER AS rank, word, a::BIGINT AS count, b::BIGINT AS other_count, score FROM (
  SELECT *, row_number() OVER (PARTITION BY collection ORDER BY score DESC, encode(word)) AS rank FROM scored
) WHERE rank <= 20
"""
