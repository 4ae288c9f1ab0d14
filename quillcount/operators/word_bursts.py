"""Days on which the use of a word bursts: a two-state automaton over each word's days."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of words and days worked on at once.
CELLS = 1_000_000


def burst_states(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each row of ``counts`` (words by days), the days on which the cheapest states are bursts.

    On a day with ``d`` words a word said ``r`` times costs
    ``-r ln q - (d - r) ln(1 - q)``, where ``q`` is its share of all words,
    doubled in a burst. Entering a burst costs ``ln`` of the number of days
    more. Equal costs are decided by fewer burst days.
    """
    share = counts.sum(axis=1) / totals.sum()
    out = np.zeros(counts.shape, bool)
    may = 2 * share < 1
    r, p = counts[may], share[may][:, None]
    n_words, n_days = r.shape
    cost = [-r * np.log(q) - (totals - r) * np.log1p(-q) for q in (p, 2 * p)]
    enter = np.log(n_days)
    best = [np.zeros(n_words), np.full(n_words, np.inf)]
    days = [np.zeros(n_words), np.zeros(n_words)]
    came_from = np.zeros((2, n_words, n_days), bool)

    def burst_is_better(normal: np.ndarray, burst: np.ndarray) -> np.ndarray:
        return (burst < normal) | ((burst == normal) & (days[1] < days[0]))

    for day in range(n_days):
        came_from[0, :, day] = burst_is_better(best[0], best[1])
        came_from[1, :, day] = burst_is_better(best[0] + enter, best[1])
        from_0, from_1 = came_from[0, :, day], came_from[1, :, day]
        best, days = (
            [np.where(from_0, best[1], best[0]) + cost[0][:, day], np.where(from_1, best[1], best[0] + enter) + cost[1][:, day]],
            [np.where(from_0, days[1], days[0]), np.where(from_1, days[1], days[0]) + 1],
        )
    state = burst_is_better(best[0], best[1])
    states = np.zeros((n_words, n_days), bool)
    for day in range(n_days - 1, -1, -1):
        states[:, day] = state
        state = np.where(state, came_from[1, :, day], came_from[0, :, day])
    out[may] = states
    return out


def word_bursts(counts: DataFrame) -> DataFrame:
    """``(word, day, count, expected)`` for each burst day of ``counts(word, day, count)``.

    The days on which any word was said form the series. A word is held in
    one row with its counts by day, which is no longer than the series.
    """
    days = counts.groupBy("day").agg(F.sum("count").alias("total"))
    series = days.agg(F.array_sort(F.collect_list(F.struct("day", "total"))).alias("series"))
    used = counts.groupBy("word").agg(F.collect_list(F.struct("day", "count")).alias("used")).crossJoin(F.broadcast(series))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            series = batch.column(2)[0].as_py()
            days = np.array([s["day"] for s in series], "datetime64[D]")
            totals = np.array([s["total"] for s in series], float)
            step = max(1, CELLS // len(days))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                used = part.column(1)
                row = np.repeat(np.arange(len(used)), used.value_lengths().to_numpy())
                said = used.flatten()
                table = np.zeros((len(used), len(days)))
                table[row, np.searchsorted(days, said.field("day").to_numpy(zero_copy_only=False))] = said.field("count").to_numpy()
                word, day = np.nonzero(burst_states(table, totals))
                expected = table.sum(axis=1)[word] / totals.sum() * totals[day]
                yield pa.record_batch(
                    [part.column(0).take(pa.array(word)), pa.array(days[day]), pa.array(table[word, day].astype(np.int64)), pa.array(expected)],
                    ["word", "day", "count", "expected"],
                )

    return used.mapInArrow(find, "word string, day date, count bigint, expected double")
