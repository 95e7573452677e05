"""Held-out evaluation of the next-word model.

Records are split by year: the model is trained on older years and tested on
triples of later years, the natural split for a corpus that grows over time.
Every measure is a join of the test triples to training counts or to the
ranked model followed by one aggregation.

Interpolation weights can also be fitted on held-out triples: these are
bucketed by the training count of their context, and
:mod:`wordcast.operators.mixture` finds the best weights of each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.scoring import interpolation_weight
from wordcast.plans.model import CountTables

# Records of years below this train the model; later years test it.
DEFAULT_SPLIT_YEAR = 2000


def train_records(records: DataFrame, split_year: int = DEFAULT_SPLIT_YEAR) -> DataFrame:
    return records.where(F.col("year") < split_year)


def test_records(records: DataFrame, split_year: int = DEFAULT_SPLIT_YEAR) -> DataFrame:
    return records.where(F.col("year") >= split_year)


def top_k_accuracy(test_triples: DataFrame, model: DataFrame, k: int = 5) -> DataFrame:
    """One row: test triples and occurrences, occurrences whose context the model
    knows (covered), occurrences whose w3 ranks within ``k`` (hits), accuracy."""
    contexts = model.select("w1", "w2").distinct().withColumn("_known", F.lit(True))
    top = model.where(F.col("rank") <= k).select("w1", "w2", "w3").withColumn(
        "_hit", F.lit(True))
    joined = (test_triples.join(contexts, ["w1", "w2"], "left")
              .join(top, ["w1", "w2", "w3"], "left"))
    zero = F.lit(0).cast("long")
    summary = joined.agg(
        F.count(F.lit(1)).alias("test_triples"),
        F.coalesce(F.sum("cnt"), zero).cast("long").alias("test_occurrences"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("cnt"))), zero).cast("long")
        .alias("covered"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("cnt"))), zero).cast("long").alias("hits"))
    return summary.withColumn(
        "accuracy", F.when(F.col("test_occurrences") != 0,
                           F.col("hits") / F.col("test_occurrences")))


def covered_accuracy(test_triples: DataFrame, model: DataFrame, k: int = 5) -> DataFrame:
    """As :func:`top_k_accuracy`, counting only triples whose context the model knows."""
    known = test_triples.join(model.select("w1", "w2"), ["w1", "w2"], "left_semi")
    top = model.where(F.col("rank") <= k).select("w1", "w2", "w3", F.lit(True).alias("_hit"))
    summary = known.join(top, ["w1", "w2", "w3"], "left").agg(
        F.count(F.lit(1)).alias("covered_triples"),
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("covered_occurrences"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("cnt"))), F.lit(0)).alias("hits"))
    return summary.withColumn("accuracy", F.when(
        F.col("covered_occurrences") != 0, F.col("hits") / F.col("covered_occurrences")))


def heldout_evidence(test_triples: DataFrame, train: CountTables) -> DataFrame:
    """Test triples ``(w1, w2, w3, cnt)`` with training counts (0 when unseen).

    n2, c1 and n1 depend only on ``(w2, w3)``; they are looked up once per
    distinct ``(w2, w3)`` of the test triples, so the triple table takes part
    in three joins instead of five.
    """
    zero = F.lit(0).cast("long")
    tri = train.trigrams.select("w1", "w2", "w3", F.col("cnt").alias("n3"))
    prefix = train.bigrams.select("w1", "w2", F.col("cnt").alias("c2"))
    suffix = train.bigrams.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                                  F.col("cnt").alias("n2"))
    middle = train.unigrams.select(F.col("w").alias("w2"), F.col("cnt").alias("c1"))
    last = train.unigrams.select(F.col("w").alias("w3"), F.col("cnt").alias("n1"))
    tails = (test_triples.select("w2", "w3").distinct()
             .join(suffix, ["w2", "w3"], "left")
             .join(middle, "w2", "left")
             .join(last, "w3", "left"))
    rows = (test_triples.join(tails, ["w2", "w3"], "inner")
            .join(tri, ["w1", "w2", "w3"], "left")
            .join(prefix, ["w1", "w2"], "left"))
    counts = [F.coalesce(F.col(c), zero).alias(c) for c in ("n3", "c2", "n2", "c1", "n1")]
    return rows.select("w1", "w2", "w3", "cnt", *counts, train.c0().alias("c0"))


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def with_estimates(evidence: DataFrame) -> DataFrame:
    """Add the maximum-likelihood estimates p3 = n3/c2, p2 = n2/c1, p1 = n1/c0
    (0 when the denominator is 0)."""
    return (evidence.withColumn("p3", F.coalesce(_ratio("n3", "c2"), F.lit(0.0)))
            .withColumn("p2", F.coalesce(_ratio("n2", "c1"), F.lit(0.0)))
            .withColumn("p1", F.coalesce(_ratio("n1", "c0"), F.lit(0.0))))


def model_variants() -> dict[str, Column]:
    """Probability of the observed w3 under several model variants."""
    k3 = interpolation_weight(F.col("n3"))
    k2 = interpolation_weight(F.col("n2"))
    one = F.lit(1.0)
    return {
        "interpolated": k3 * F.col("p3") + (one - k3) * k2 * F.col("p2")
        + (one - k3) * (one - k2) * F.col("p1"),
        "bigram_unigram": k2 * F.col("p2") + (one - k2) * F.col("p1"),
        "unigram": F.col("p1"),
    }


def log_likelihood(evidence: DataFrame) -> DataFrame:
    """Per variant: occurrences scored (p > 0), log-likelihood and perplexity.

    Occurrences whose last word never occurs in training have probability 0
    under every variant; they are counted apart as out of vocabulary.
    """
    estimates = with_estimates(evidence)
    variants = model_variants()
    stacked = estimates.select("cnt", F.explode(F.array(*[
        F.struct(F.lit(name).alias("variant"), expr.alias("p"))
        for name, expr in variants.items()])).alias("_v")).select("cnt", "_v.*")
    scored = F.col("p") > 0
    summary = stacked.groupBy("variant").agg(
        F.sum("cnt").cast("long").alias("test_occurrences"),
        F.coalesce(F.sum(F.when(scored, F.col("cnt"))), F.lit(0)).cast("long")
        .alias("scored_occurrences"),
        F.coalesce(F.sum(F.when(scored, F.col("cnt") * F.log(F.col("p")))), F.lit(0.0))
        .alias("log_likelihood"))
    return summary.withColumn(
        "perplexity", F.when(F.col("scored_occurrences") > 0,
                             F.exp(-F.col("log_likelihood") / F.col("scored_occurrences"))))


def context_bucket(c2: Column) -> Column:
    """Bucket of a context by its training count: floor(log2(c2 + 1))."""
    return F.floor(F.log2(c2.cast("double") + F.lit(1.0))).cast("int")


def bucket_bounds(bucket: int) -> tuple[int, int]:
    """Smallest and largest c2 of a bucket."""
    return (2 ** bucket - 1, 2 ** (bucket + 1) - 2)


# Contexts are bucketed by their count: below the first bound, from it up, and so on.
CONTEXT_COUNT_BOUNDS = (100, 1_000, 10_000, 100_000)


def count_level(c2: Column) -> Column:
    """How many of the CONTEXT_COUNT_BOUNDS a context's count reaches."""
    return sum((F.when(c2 >= bound, 1).otherwise(0) for bound in CONTEXT_COUNT_BOUNDS), F.lit(0))


def fitted_scores(evidence: DataFrame, weights: DataFrame) -> DataFrame:
    """``(w1, w2, w3, prob)`` of complete evidence, weighted by the level of its context.

    ``weights`` holds ``(bucket, l3, l2, l1)``, a row for each level.
    """
    prob = (F.col("l3") * F.try_divide("n3", "c2") + F.col("l2") * F.try_divide("n2", "c1")
            + F.col("l1") * F.try_divide("n1", "c0"))
    return (evidence.withColumn("bucket", count_level(F.col("c2")))
            .join(F.broadcast(weights), "bucket")
            .select("w1", "w2", "w3", prob.alias("prob")).where("prob is not null"))
