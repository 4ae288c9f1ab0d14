"""Who answers whom in the plays, and how central each speaker is to the talk."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcount.operators.running import max_before
from quillcount.session import written

DAMPING = 0.85
#: Passes planned together before their result is written and compared.
PASSES = 6


def answers(openings: DataFrame) -> DataFrame:
    """``(speaker, answered, count)``: how often a speaker's speech follows one of another speaker.

    ``openings(file_path, line_no, speaker)`` has one row per speech.
    """
    speech = openings.withColumn("speech", F.struct("line_no", "speaker"))
    latest = max_before(speech, ["file_path"], "line_no", "speech", "before")
    links = latest.where(F.col("before.speaker") != F.col("speaker"))
    return links.groupBy("speaker", F.col("before.speaker").alias("answered")).agg(F.count(F.lit(1)).alias("count"))


def best_mix(steps: np.ndarray) -> np.ndarray:
    """How much of each pass to take so that the mixed step is least; ``steps`` has the products of all two steps."""
    inverse = np.linalg.pinv(steps / np.trace(steps), rcond=1e-15, hermitian=True).sum(axis=1)
    return inverse / inverse.sum()


def centrality(speakers: DataFrame, links: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """``(speaker, score)``: the share of attention each speaker ends up with.

    Attention passes from a speaker to those they answer, in proportion to
    how often, and a part of it to everybody. What speakers without an answer
    hold goes to everybody alike, which raises all scores by one factor. So
    their part can be left out until the scores are scaled to add up to 1,
    and each pass is one join and one sum.

    Speakers remember their weights of the last few passes. The mix of these
    that comes closest to standing still is where the next passes begin, so a
    few dozen do the work of hundreds. They end when a pass changes nothing
    but rounding. The driver sees only sums over all speakers.
    """
    given = links.groupBy("speaker").agg(F.sum("count").alias("given"))
    shares = links.join(given, "speaker").select(
        F.col("speaker").alias("giver"), F.col("answered").alias("speaker"), (DAMPING * F.col("count") / F.col("given")).alias("share")
    )
    # Everybody's link to themselves brings what everybody gets, and carries their memory along.
    own = speakers.select(F.col("speaker").alias("giver"), "speaker", F.lit(None).cast("double").alias("share"))
    shares = written(shares.unionByName(own), "answer-shares")
    is_own, no_past = F.col("share").isNull(), F.array().cast("array<double>")
    weights = speakers.select("speaker", F.lit(1 / (1 - DAMPING)).alias("weight"))
    while True:
        weights = weights.select("speaker", "weight", no_past.alias("past"))
        for _ in range(PASSES):
            passed = shares.join(weights.withColumnRenamed("speaker", "giver"), "giver").select(
                "speaker",
                F.when(is_own, 1.0).otherwise(F.col("share") * F.col("weight")).alias("weight"),
                F.when(is_own, F.array_append("past", F.col("weight"))).alias("past"),
            )
            weights = passed.groupBy("speaker").agg(F.sum("weight").alias("weight"), F.max("past").alias("past"))
        weights = written(weights.select("speaker", "weight", F.array_append("past", F.col("weight")).alias("past")), "speaker-weights")
        step = [F.get("past", F.lit(i + 1)) - F.get("past", F.lit(i)) for i in range(PASSES)]
        products = [F.sum(step[i] * step[j]) for i in range(PASSES) for j in range(PASSES)]
        total, moved, *products = weights.agg(F.sum("weight"), F.sum(F.abs(step[-1])), *products).first()
        if total is None or moved <= tolerance * total:
            return weights.select("speaker", (F.col("weight") / F.lit(total)).alias("score"))
        mix = best_mix(np.array(products).reshape(PASSES, PASSES)).tolist()
        weights = weights.select("speaker", sum(F.get("past", F.lit(i + 1)) * part for i, part in enumerate(mix)).alias("weight"))


def speaker_centrality(openings: DataFrame) -> DataFrame:
    """``(speaker, answers_given, answers_received, score)`` of everybody with a speech in ``openings``."""
    speakers = written(openings.select("speaker").distinct(), "speakers")
    links = written(answers(openings), "answers")
    given = links.groupBy("speaker").agg(F.sum("count").alias("answers_given"))
    received = links.groupBy(F.col("answered").alias("speaker")).agg(F.sum("count").alias("answers_received"))
    scores = centrality(speakers, links)
    return scores.join(given, "speaker", "left").join(received, "speaker", "left").select(
        "speaker", F.coalesce("answers_given", F.lit(0)).alias("answers_given"), F.coalesce("answers_received", F.lit(0)).alias("answers_received"), "score"
    )
