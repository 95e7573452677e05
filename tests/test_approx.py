"""Approximate summaries checked against exact answers."""

from __future__ import annotations

import bisect

import pytest

from conftest import data_dir
from wordcast.operators import sketches
from wordcast.plans import approx, counting


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def word_counts(spark, folder):
    return {r.w: r.cnt for r in counting.word_counts(spark, folder).collect()}


def test_distinct_estimates_within_two_percent(spark, folder):
    est = {r.n: r.approx_distinct for r in approx.approx_distinct_ngrams(spark, folder).collect()}
    exact = {1: counting.word_counts(spark, folder).count(),
             2: counting.bigram_counts(spark, folder).count(),
             3: counting.trigram_counts(spark, folder).count()}
    for n in (1, 2, 3):
        assert abs(est[n] - exact[n]) <= 0.02 * exact[n]


def test_top_words_report_heavy_and_only_heavy_words(spark, folder, word_counts):
    c0 = sum(word_counts.values())
    top = {r.w: r.est_cnt for r in approx.approx_top_words(spark, folder).collect()}
    assert {w for w, c in word_counts.items() if c > 0.005 * c0} <= set(top)
    assert not {w for w, c in word_counts.items() if c < 0.0025 * c0} & set(top)
    assert all(abs(top[w] - word_counts[w]) <= 0.001 * c0 for w in top)


def test_heavy_hitters_bounded_counters_on_skewed_rows(spark):
    # Made-up stream: one item holds a third of the weight, many rare items.
    rows = [("hot", 1)] * 3000 + [(f"rare{i}", 1) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string, weight long").repartition(4)
    found = {r.item: r.est_cnt for r in
             sketches.heavy_hitters(df, "item", "weight", 0.1, k=50).collect()}
    assert set(found) == {"hot"}
    assert 3000 - 9000 / 51 <= found["hot"] <= 3000


def test_pair_sketch_never_undercounts(spark, folder):
    est = approx.approx_pair_count_sketch(spark, folder).toPandas()
    exact = counting.bigram_counts(spark, folder).toPandas()
    merged = exact.merge(est, on=["w1", "w2"], how="left")
    assert len(merged) == len(exact) == len(est)
    assert (merged.est_cnt >= merged.cnt).all()
    total = exact.cnt.sum()
    assert ((merged.est_cnt - merged.cnt) <= 0.001 * total).mean() >= 0.99


def test_quantile_ranks_within_one_percent(spark, folder, word_counts):
    values = sorted(word_counts.values())
    for row in approx.approx_word_count_quantiles(spark, folder).collect():
        lo = bisect.bisect_left(values, row.value)
        hi = bisect.bisect_right(values, row.value)
        target = row.q * len(values)
        assert row.value in word_counts.values()
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_sketch_shape_rule():
    assert sketches.sketch_shape(0.001, 0.01) == (2719, 5)
