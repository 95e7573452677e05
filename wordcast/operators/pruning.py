"""Make the model smaller by leaving out what pair and word counts predict nearly as well."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.scoring import interpolated_score
from wordcast.operators.ranking import rank_next_words, with_running_total


def with_loss(scored: DataFrame) -> DataFrame:
    """Add ``loss``: the log-likelihood that the counted text loses without the triple.

    Without it, the score of the same words has n3 = 0.  Null where either
    score is not positive.
    """
    fallback = interpolated_score(F.lit(0), F.col("c2"), F.col("n2"), F.col("c1"), F.col("n1"),
                                  F.col("c0"))
    loss = F.col("n3") * F.log(F.try_divide(F.col("prob"), fallback))
    return scored.withColumn("loss", F.when(loss.isNotNull(), F.greatest(loss, F.lit(0.0))))


def prune(scored: DataFrame, most_loss: float = 0.01) -> DataFrame:
    """The triples to keep, and those to drop, told apart by the column ``kept``.

    ``scored`` holds the counts and ``prob`` of every triple.  Triples with the
    smallest loss are dropped first, as long as all losses together are at
    most ``most_loss`` per counted triple (a rise in perplexity by about
    that share).
    """
    losses = with_loss(scored).select("w1", "w2", "w3", "n3", "prob", "loss")
    order = [F.col("loss").asc_nulls_last(), "w1", "w2", "w3"]
    rows = with_running_total(losses, order, "loss", "lost")
    limit = rows.agg(F.sum("n3") * most_loss).scalar()
    return rows.withColumn("kept", F.col("loss").isNull() | (F.col("lost") > limit)).drop("lost")


def pruned_model(pruned: DataFrame) -> DataFrame:
    """``(w1, w2, w3, prob, loss, rank)`` of the kept triples, ranked anew."""
    return rank_next_words(pruned.where("kept")).select("w1", "w2", "w3", "prob", "loss", "rank")
