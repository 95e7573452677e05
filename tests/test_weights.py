"""Fitted interpolation weights and held-out measures on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import data_dir
from golden import write_corpus
from wordcast.operators import evaluation, mixture
from wordcast.plans.evaluation import fitted_model_top_words, fitted_weights_by_period
from wordcast.plans.phrases import best_continuations


def test_known_weights_are_recovered(spark):
    # With one-hot estimates the best weights are the shares of the occurrences.
    rows = [(0, 70, 1.0, 0.0, 0.0), (0, 20, 0.0, 1.0, 0.0), (0, 10, 0.0, 0.0, 1.0),
            (1, 5, 0.9, 0.2, 0.1), (1, 7, 0.8, 0.1, 0.2)]
    fits = mixture.fit_weights(spark.createDataFrame(
        rows, "bucket int, cnt long, p3 double, p2 double, p1 double"))
    assert all(fit.converged for fit in fits.values())
    assert fits[0].weights == pytest.approx([0.7, 0.2, 0.1], abs=1e-7)
    assert fits[0].occurrences == 100
    assert fits[1].weights == pytest.approx([1, 0, 0], abs=1e-7)


def test_weights_are_the_maximum(spark):
    random = np.random.default_rng(3)
    p = random.dirichlet([0.5] * 20, size=3).T
    counts = random.integers(1, 10**6, 20)
    rows = [(4, int(c), *map(float, q)) for c, q in zip(counts, p)]
    fit = mixture.fit_weights(spark.createDataFrame(
        rows, "bucket int, cnt long, p3 double, p2 double, p1 double"))[4]
    assert fit.converged and fit.weights.sum() == pytest.approx(1)
    # At the maximum no weight has a steeper slope than the occurrences allow.
    slopes = (counts[:, None] * p / (p @ fit.weights)[:, None]).sum(axis=0) / counts.sum()
    assert slopes.max() <= 1 + 1e-6


def test_log_likelihood_by_hand(spark):
    evidence = spark.createDataFrame(
        [("a", "b", "c", 2, 0, 0, 0, 8, 0, 6, 24), ("a", "b", "x", 3, 0, 0, 0, 8, 0, 0, 24)],
        "w1 string, w2 string, w3 string, cnt long, n3 long, n0 long, c2 long, c1 long, n2 long, "
        "n1 long, c0 long")
    rows = {row.variant: row for row in evaluation.log_likelihood(evidence).collect()}
    assert rows["unigram"].log_likelihood == pytest.approx(2 * math.log(6 / 24))
    assert rows["unigram"].perplexity == pytest.approx(4)
    assert (rows["unigram"].test_occurrences, rows["unigram"].scored_occurrences) == (5, 2)
    # Without evidence for the pair or triple both weights are one half.
    assert rows["interpolated"].log_likelihood == pytest.approx(2 * math.log(6 / 24 / 4))


def test_fitted_model_uses_the_left_out_years(spark, tmp_path):
    # The years ending in 0 always continue "a b" with c; the pair "b d" is more common.
    corpora = {1: [("a", 2001, 50), ("b", 2001, 200), ("c", 2001, 10), ("d", 2001, 100)],
               2: [("a b", 2001, 50), ("b c", 2001, 10), ("b d", 2001, 100)],
               3: [("a b c", 2001, 9), ("a b d", 2001, 1), ("a b c", 2010, 40),
                   ("a b c", 2015, 3), ("a b x", 2015, 1)]}
    folder = write_corpus(spark, str(tmp_path / "corpus"), corpora)
    out = str(tmp_path / "out")
    top = fitted_model_top_words(spark, folder, out).collect()
    assert [(r.w3, r.rank) for r in sorted(top, key=lambda r: r.rank)] == [("c", 1), ("d", 2)]
    assert top[0].prob == pytest.approx(52 / 50)  # all weight on the triple estimate
    weights = {r.bucket: (r.l3, r.l2, r.l1) for r in spark.read.parquet(f"{out}/weights").collect()}
    assert weights[0] == pytest.approx((1, 0, 0), abs=1e-6) and len(weights) == 5
    assert weights[4] == pytest.approx((1 / 3, 1 / 3, 1 / 3))
    accuracy = {r.formula: r.accuracy for r in spark.read.parquet(f"{out}/accuracy").collect()}
    assert accuracy == {"fitted": 0.75, "fixed": 0.75}


def test_continuations_equal_all_paths(spark):
    random = np.random.default_rng(5)
    words = "abcd"
    model = {(x, y, z): float(random.choice([0.25, 0.5, 1.0])) for x in words for y in words
             for z in words if random.random() < 0.7}
    paths = {}
    for (x, y, z), p in model.items():
        for u in words:
            if (y, z, u) in model:
                paths.setdefault((x, y), []).append((-p * model[y, z, u], [z, u]))
    contexts = spark.createDataFrame([("a", "b"), ("c", "c"), ("q", "a")], "w1 string, w2 string")
    found = best_continuations(spark.createDataFrame(
        [(*key, p) for key, p in model.items()], "w1 string, w2 string, w3 string, prob double"),
        2, 3, contexts).orderBy("w1", "w2", "rank").collect()
    assert [(r.w1, r.w2, -r.prob, r.next) for r in found] == [
        (*key, *path) for key in (("a", "b"), ("c", "c")) for path in sorted(paths[key])[:3]]


def test_periods_have_their_own_weights(spark):
    rows = fitted_weights_by_period(spark, data_dir("sf0.01")).collect()
    assert {r.period for r in rows} == {"early", "late"}
    assert len({(r.period, r.bucket) for r in rows}) == len(rows)
    for row in rows:
        assert min(row.a, row.b, row.c) >= 0 and math.isclose(row.a + row.b + row.c, 1)
        assert row.own_log >= row.shared_log and row.occurrences > 0
    assert any(r.own_log > r.shared_log for r in rows)
