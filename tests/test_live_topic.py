"""Live-topic streams: DuckDB statements, division into micro-batches, and state that expires."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from quillcount.operators.word_bursts import burst_states, word_bursts
from quillcount.session import new_work_dir
from quillcount.streaming.sources import RECORD_SCHEMA


@pytest.fixture(scope="module")
def arrivals(spark):
    """Made-up records in order of arrival, up to 40 minutes late, as one file and as a file for each micro-batch."""
    rng, start = random.Random(2), dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    sent = []
    for partition in (0, 1):
        at = 0.0
        for offset in range(250):
            at += rng.choice([10, 60, 300, 1800, 1801, 9000] if offset % 5 == 0 else [5, 20])
            late = rng.choice([0, 0, 0, rng.randint(0, 2400)])
            value = rng.choice([b"Ay, my lord.", b"No. no!", b"O", b"<Exit.>", b"", None])
            sent.append((at + late, partition, at, value))
    sent.sort(key=lambda r: r[0])
    offsets = {0: itertools.count(), 1: itertools.count()}
    rows = [(None, v, "play-live", p, next(offsets[p]), start + dt.timedelta(seconds=at), 0) for _, p, at, v in sent]
    rows = [r for i, r in enumerate(rows) for _ in range(1 + (i % 40 == 0))]
    work = new_work_dir(spark, "arrivals")
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{work}/whole/b0")
    step = len(rows) // 6 + 1
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i : i + step], RECORD_SCHEMA).coalesce(1).write.parquet(f"{work}/parts/b{i:04d}")
    return f"{work}/whole/*", f"{work}/parts/*"


def cheapest_states(r, totals, p):
    """The cheapest sequence of states by trying all."""
    best = None
    for states in itertools.product([0, 1], repeat=len(r)):
        cost, before = 0.0, 0
        for s, said, d in zip(states, r, totals, strict=True):
            q = p * (1 + s)
            cost += -said * math.log(q) - (d - said) * math.log(1 - q) + (math.log(len(r)) if s > before else 0)
            before = s
        if best is None or (round(cost, 9), sum(states)) < best[0]:
            best = ((round(cost, 9), sum(states)), states)
    return best[1]


def test_burst_days_match_all_sequences(spark):
    rng = np.random.default_rng(6)
    counts = rng.poisson(rng.choice([0.3, 1, 12], (60, 8))).astype(float)
    counts[0] = 400  # more than half of all words
    counts = counts[counts.sum(axis=1) > 0]
    totals, shares = counts.sum(axis=0), counts.sum(axis=1) / counts.sum()
    want = np.array([cheapest_states(r, totals, p) if 2 * p < 1 else [0] * 8 for r, p in zip(counts, shares, strict=True)], bool)
    assert (burst_states(counts, totals) == want).all() and want.any()
    days = [dt.date(2026, 4, 1) + dt.timedelta(days=2 * k) for k in range(8)]
    rows = [(f"w{i}", days[k], int(n)) for i, r in enumerate(counts) for k, n in enumerate(r) if n]
    found = word_bursts(spark.createDataFrame(rows, "word string, day date, count long").repartition(3)).collect()
    assert {(r.word, r.day) for r in found} == {(f"w{i}", days[k]) for i, k in zip(*np.nonzero(want), strict=True)}
    for r in found:
        i, k = int(r.word[1:]), days.index(r.day)
        assert r["count"] == counts[i, k] and r.expected == pytest.approx(shares[i] * totals[k])
