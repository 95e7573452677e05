"""Pruned and smoothed models and shifts in use, on small made-up tables."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
from wordcast.operators.smoothing import continuation_scores
from wordcast.operators.usage import span_starts, usage_changes


def test_each_context_sums_to_one(spark):
    rng = random.Random(1)
    rows = {tuple(rng.choices("abcdef", k=3)): rng.randint(0, 4) for _ in range(80)}
    table = spark.createDataFrame([(*words, n) for words, n in rows.items()],
                                  "w1 string, w2 string, w3 string, cnt long")
    found = continuation_scores(table).collect()
    assert len(found) == sum(n > 0 for n in rows.values())
    for context in {(r.w1, r.w2) for r in found}:
        own = [r for r in found if (r.w1, r.w2) == context]
        total = sum(r.prob for r in own) + own[0].backoff * (1 - sum(r.lower for r in own))
        assert math.isclose(total, 1)


def plain_starts(counts, totals, cost):
    """The best of all splits; ties go to fewer spans, then to earlier starts."""
    def worth(bounds):
        value = -cost * (len(bounds) - 1)
        for a, b in itertools.pairwise(bounds):
            p, q = sum(counts[a:b]) / sum(counts), sum(totals[a:b]) / sum(totals)
            value += p * math.log(p / q) if p else 0
        return value
    splits = [[0, *inner, len(counts)] for n in range(len(counts))
              for inner in itertools.combinations(range(1, len(counts)), n)]
    return min(splits, key=lambda s: (-round(worth(s), 9), len(s), s))[:-1]


def test_spans_equal_a_search_of_all_splits():
    rng = random.Random(2)
    for _ in range(150):
        totals = [rng.randint(1, 50) for _ in range(rng.randint(1, 8))]
        counts = [rng.choice([0, 0, 1, 5, 20]) for _ in totals]
        counts[rng.randrange(len(counts))] += 1
        table = np.array([counts, counts[::-1]])
        assert span_starts(table, np.array(totals)) == [
            plain_starts(row, totals, 0.05) for row in (counts, counts[::-1])]


def test_planted_shifts_are_found(spark):
    rows = [("steady", year, 100) for year in range(1900, 1950)]
    rows += [("new", year, 100) for year in range(1930, 1950)]
    rows += [("new", None, 5), ("gone", 1900, -3), ("new", 1890, 0)]
    found = usage_changes(spark.createDataFrame(rows, "w string, year int, cnt long")).collect()
    changes = {(r.w, r.year): (r.rate_before, r.rate_after) for r in found}
    assert changes == {("steady", 1930): (1e6, 5e5), ("new", 1930): (0.0, 5e5)}
    assert usage_changes(spark.createDataFrame([], "w string, year int, cnt long")).count() == 0
