"""Maximum-likelihood weights of the trigram, pair and word estimates.

Per bucket the weights ``(l3, l2, l1)`` are at least 0, sum to 1 and maximise
the sum of ``cnt * ln(l3*p3 + l2*p2 + l1*p1)`` over held-out triples.  The
function is concave, so Newton steps within the simplex reach the maximum in
few rounds.  Spark adds up the gradient and the curvature of every bucket in
one aggregation a round; the driver only sees ten numbers per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESTIMATES = ("p3", "p2", "p1")
# Parts of a Newton step that are tried, the longest good one being taken.
STEPS = (1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001)


@dataclass
class Fit:
    """Weights of one bucket, the occurrences behind them, and how the fit ended."""

    weights: np.ndarray
    occurrences: int = 0
    log_likelihood: float = 0.0
    rounds: int = 0
    converged: bool = False


def _mix(weights: dict[int, np.ndarray]) -> Column:
    table = F.create_map(*[x for bucket, w in sorted(weights.items()) for x in (
        F.lit(bucket), F.array(*[F.lit(float(v)) for v in w]))])
    chosen = F.element_at(table, F.col("bucket"))
    return sum((F.get(chosen, i) * F.col(p) for i, p in enumerate(ESTIMATES)), F.lit(0.0))


def best_on_simplex(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """The weights v that maximise ``gradient.v - v.curvature.v / 2`` on the simplex.

    Every set of non-zero weights is solved for; the best feasible one wins.
    """
    best, best_value = None, -np.inf
    for size in (1, 2, 3):
        for used in map(list, combinations(range(3), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size] = curvature[np.ix_(used, used)]
            system[size, size] = 0
            # A common factor keeps the two kinds of rows in the same range.
            scale = max(float(np.abs(system[:size, :size]).max()), 1e-300)
            system[:size, :size] /= scale
            solved = np.linalg.lstsq(system, np.r_[gradient[used] / scale, 1.0], rcond=None)[0]
            v = np.zeros(3)
            v[used] = solved[:size]
            value = gradient @ v - v @ curvature @ v / 2
            if v.min() >= 0 and abs(v.sum() - 1) < 1e-9 and value > best_value:
                best, best_value = v, value
    return best


def fit_weights(estimates: DataFrame, tolerance: float = 1e-8,
                max_rounds: int = 100) -> dict[int, Fit]:
    """Weights per bucket of ``estimates`` (bucket, cnt, p3, p2, p1).

    Each row needs a positive cnt and a positive estimate.  The table is read
    twice a round, so it should be a stored one.  A bucket is converged once a
    whole step would move no weight by more than ``tolerance``.
    """
    fits = {row.bucket: Fit(np.full(3, 1 / 3)) for row in
            estimates.select("bucket").distinct().collect()}
    for number in range(1, max_rounds + 1):
        active = {bucket: fit.weights for bucket, fit in fits.items() if not fit.converged}
        if not active:
            break
        rows = estimates.where(F.col("bucket").isin(list(active)))
        slopes = [F.sum(F.col("cnt") * F.col(p) / F.col("mix")) for p in ESTIMATES]
        bends = [F.sum(F.col("cnt") * F.col(p) / F.col("mix") * F.col(q) / F.col("mix"))
                 for p in ESTIMATES for q in ESTIMATES]
        found = rows.withColumn("mix", _mix(active)).groupBy("bucket").agg(
            F.sum("cnt").alias("cnt"), F.sum(F.col("cnt") * F.log("mix")).alias("fit"),
            F.array(*slopes).alias("slopes"), F.array(*bends).alias("bends")).collect()
        moves, gains = {}, {}
        for row in found:
            fit, gradient = fits[row.bucket], np.array(row.slopes)
            # Curvature times weights is the gradient, hence the factor of two.
            target = best_on_simplex(2 * gradient, np.array(row.bends).reshape(3, 3))
            moves[row.bucket] = target - fit.weights
            gains[row.bucket] = float(gradient @ moves[row.bucket])
            fit.occurrences, fit.log_likelihood, fit.rounds = int(row.cnt), row.fit, number
            fit.converged = bool(np.abs(moves[row.bucket]).max() <= tolerance)
        moving = [bucket for bucket in moves if not fits[bucket].converged]
        if not moving:
            continue
        tried = [_mix({b: fits[b].weights + step * moves[b] for b in moving}) for step in STEPS]
        reached = rows.where(F.col("bucket").isin(moving)).groupBy("bucket").agg(F.array(*[
            F.when(F.min(mix) > 0, F.sum(F.col("cnt") * F.log(mix))) for mix in tried
        ]).alias("fits")).collect()
        for row in reached:
            fit = fits[row.bucket]
            slack = 1e-12 * abs(fit.log_likelihood)
            step = next((step for step, value in zip(STEPS, row.fits) if value is not None
                         and value >= fit.log_likelihood + 0.1 * step * gains[row.bucket] - slack),
                        STEPS[-1])
            fit.weights = fit.weights + step * moves[row.bucket]
    return fits


def log_likelihoods(estimates: DataFrame, weights: dict[int, np.ndarray]) -> dict[int, float]:
    """The sum of ``cnt * ln(score)`` per bucket of ``estimates`` under given weights."""
    if not weights:
        return {}
    return {row.bucket: row.fit for row in estimates.groupBy("bucket").agg(
        F.sum(F.col("cnt") * F.log(_mix(weights))).alias("fit")).collect()}
