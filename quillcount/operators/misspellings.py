"""Likely misspellings: rare words one slip away from a far more common word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A form joins words by what they have in common once the slip is undone.
EXACT, SHORTENED = 0, -1


def _form(at: Column | int, text: Column) -> Column:
    return F.struct((F.lit(at) if isinstance(at, int) else at).cast("int").alias("at"), text.alias("text"))


def _without(word: Column, place: Column) -> Column:
    """The word without the character at a place (from 1)."""
    return F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, F.length(word)))


def _swapped(word: Column, place: Column) -> Column:
    """The word with the character at a place and the next one exchanged."""
    first, second = F.substring(word, place, F.lit(1)), F.substring(word, place + 1, F.lit(1))
    return F.concat(F.substring(word, F.lit(1), place - 1), second, first, F.substring(word, place + 2, F.length(word)))


def model_forms(word: Column) -> Column:
    """What one slip makes of a word: a character lost, exchanged with the next, replaced (left open) or added (the word)."""
    places = F.sequence(F.lit(1), F.length(word))
    return F.concat(
        F.array(_form(SHORTENED, word)),
        F.transform(places, lambda i: _form(EXACT, _without(word, i))),
        F.transform(places, lambda i: _form(i, _without(word, i))),
        F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: _form(EXACT, _swapped(word, i))),
    )


def slip_forms(word: Column) -> Column:
    """How a misspelt word meets its model's forms: as it is, with one character left open, and with one removed."""
    places = F.sequence(F.lit(1), F.length(word))
    return F.concat(
        F.array(_form(EXACT, word)),
        F.transform(places, lambda i: _form(i, _without(word, i))),
        F.transform(places, lambda i: _form(SHORTENED, _without(word, i))),
    )


def likely_misspellings(counts: DataFrame, min_length: int = 4, factor: int = 100) -> DataFrame:
    """``(word, count, model, model_count)`` for the words of ``counts(word, count)`` that look misspelt.

    A model occurs at least ``factor`` times as often as the word and becomes
    it by one character inserted, removed or replaced, or two neighbours
    exchanged. The commonest model counts, ties by smallest text. Words meet
    in an equi-join of their forms, about two for each character, so no two
    words are compared that have no slip in common.
    """
    long_enough = counts.where(F.length("word") >= min_length)
    models = long_enough.where(F.col("count") >= factor)
    # One slip changes the length by one at most. Words without a partner of such a length are left out: very long ones would have very many forms.
    near = F.explode(F.array(F.length("word") - 1, F.length("word"), F.length("word") + 1)).alias("length")
    most = models.select(near, "count").groupBy("length").agg(F.max("count").alias("most"))
    rare = long_enough.join(F.broadcast(most), F.length("word") == F.col("length")).where(F.col("count") * factor <= F.col("most")).select("word", "count")
    least = rare.select(near, "count").groupBy("length").agg(F.min("count").alias("least"))
    models = models.join(F.broadcast(least), F.length("word") == F.col("length")).where(F.col("count") >= factor * F.col("least"))
    slips = rare.select("word", "count", F.explode(slip_forms(F.col("word"))).alias("form"))
    known = models.select(F.col("word").alias("model"), F.col("count").alias("model_count"), F.explode(model_forms(F.col("word"))).alias("form"))
    met = slips.join(known, "form").where((F.col("model") != F.col("word")) & (F.col("model_count") >= factor * F.col("count")))
    best = F.min(F.struct((-F.col("model_count")).alias("less"), "model")).alias("best")
    return met.groupBy("word", "count").agg(best).select("word", "count", F.col("best.model").alias("model"), (-F.col("best.less")).alias("model_count"))
