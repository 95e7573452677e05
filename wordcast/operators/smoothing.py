"""Scores that form a distribution: discounted counts and continuation counts.

A context keeps back a little of every count it has seen and spreads that over
all words by how many different words each one follows.  A word that only ever
follows one other ("Francisco") is thus no likely guess after an unknown context,
however frequent it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.session import written


def discount(counts: DataFrame, name: str) -> Column:
    """What to take off every count: n1 / (n1 + 2 n2), from how many counts are 1 and 2."""
    once, twice = (F.count_if(F.col(name) == n) for n in (1, 2))
    return counts.agg(F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(
        0.5)).scalar()


def continuation_scores(trigrams: DataFrame) -> DataFrame:
    """``(w1, w2, w3, prob, backoff, lower)`` of every triple with a count above 0.

    ``lower`` is the probability of w3 after w2 alone and ``backoff`` the share
    that the context leaves to it, so unseen words have ``backoff * lower``.
    Over all last words of the corpus, each context's probabilities sum to 1.
    """
    triples = written(trigrams.where("cnt > 0"), "triples")
    pairs = written(triples.groupBy("w2", "w3").agg(F.count("*").alias("before")), "continuations")
    after = pairs.groupBy("w2").agg(F.sum("before").alias("total"), F.count("*").alias("words"))
    follows = pairs.groupBy("w3").agg(F.count("*").alias("firsts"))
    all_pairs = pairs.agg(F.count("*")).scalar()
    kept_back = discount(pairs, "before")
    lower = ((F.col("before") - kept_back) / F.col("total")
             + kept_back * F.col("words") / F.col("total") * F.col("firsts") / all_pairs)
    lower = pairs.join(after, "w2").join(follows, "w3").select("w2", "w3", lower.alias("lower"))
    contexts = triples.groupBy("w1", "w2").agg(F.sum("cnt").alias("seen"),
                                               F.count("*").alias("words"))
    taken = discount(triples, "cnt")
    scored = triples.join(lower, ["w2", "w3"]).join(contexts, ["w1", "w2"]).withColumn(
        "backoff", taken * F.col("words") / F.col("seen"))
    prob = (F.col("cnt") - taken) / F.col("seen") + F.col("backoff") * F.col("lower")
    return scored.select("w1", "w2", "w3", prob.alias("prob"), "backoff", "lower")
