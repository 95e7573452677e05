"""The best next words of any context, also of one that was never seen.

Every known word may come next, so scoring all of them for all contexts would be
a cross join.  It is not needed.  Words that did not follow the whole context
are ranked by pair and word counts alone, the same for all contexts that end in
w2; and words that never followed w2 are ranked by their own count, the same
everywhere.  A ranked list of which n words do not count (because more is known
of them) holds the best k of the others in its first n + k entries:

* the list of all words is read, for each w2, that far beyond its followers;
* the list after w2 is read, for each context, that far beyond its next words.

So the work grows with the pairs and triples of the requested contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.scoring import score_with_gaps
from wordcast.operators.ranking import context_order, numbered_in_order, rank_next_words
from wordcast.session import written


def _scored(rows: DataFrame, c0: Column) -> DataFrame:
    """Add ``prob``; counts that the rows have no column for are missing."""
    counts = [F.col(name) if name in rows.columns else F.lit(None).cast("long")
              for name in ("n3", "c2", "n2", "c1", "n1")]
    return rows.withColumn("prob", score_with_gaps(*counts, c0))


def words_by_count(unigrams: DataFrame, c0: Column) -> DataFrame:
    """``(w3, n1, place)``: all words, numbered in their order after an unknown word."""
    words = unigrams.select(F.col("w").alias("w3"), F.col("cnt").alias("n1"))
    return numbered_in_order(_scored(words, c0), context_order(), "place").drop("prob")


def words_after(last: DataFrame, bigrams: DataFrame, words: DataFrame, c0: Column) -> DataFrame:
    """``(w2, w3, prob, place)``: the first ``depth`` next words of each w2.

    ``last`` holds ``(w2, c1, depth)``; scores leave the word before w2 open.
    """
    pairs = bigrams.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                           F.col("cnt").alias("n2"))
    followers = written(pairs.join(last, "w2").join(words, "w3"), "followers")
    known = followers.groupBy("w2").agg(F.count("*").alias("known"))
    reach = F.col("depth") + F.coalesce("known", F.lit(0))
    others = last.join(known, "w2", "left").select(
        "w2", "c1", "depth", F.explode(F.sequence(F.lit(1).cast("long"), reach)).alias("place"))
    others = others.join(followers.select("w2", "place"), ["w2", "place"], "left_anti").join(
        words, "place")
    rows = _scored(followers.unionByName(others, allowMissingColumns=True), c0)
    order = Window.partitionBy("w2").orderBy(*context_order())
    return rows.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= F.col("depth")).select("w2", "w3", "prob", "place")


def best_next_words(contexts: DataFrame, trigrams: DataFrame, bigrams: DataFrame,
                    unigrams: DataFrame, c0: Column, k: int = 5) -> DataFrame:
    """The ``k`` likeliest words ``(w1, w2, rank, w3, prob)`` after each context ``(w1, w2)``.

    All words of ``unigrams`` are candidates, so a context has fewer rows only
    if there are fewer words.  Missing counts are taken as 0.
    """
    words = words_by_count(unigrams, c0)
    contexts = (contexts.distinct()
                .join(bigrams.select("w1", "w2", F.col("cnt").alias("c2")), ["w1", "w2"], "left")
                .join(unigrams.select(F.col("w").alias("w2"), F.col("cnt").alias("c1")), "w2",
                      "left"))
    seen = contexts.join(trigrams.select("w1", "w2", "w3", F.col("cnt").alias("n3")), ["w1", "w2"])
    pairs = bigrams.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                           F.col("cnt").alias("n2"))
    seen = written(_scored(seen.join(words, "w3").join(pairs, ["w2", "w3"], "left"), c0).select(
        "w1", "w2", "w3", "prob"), "seen-next-words")
    # The whole context is known to be followed by so many words.
    known = seen.groupBy("w1", "w2").agg(F.count("*").alias("known"))
    contexts = written(contexts.join(known, ["w1", "w2"], "left").select(
        "w1", "w2", "c1", (F.coalesce("known", F.lit(0)) + k).alias("depth")), "contexts")
    last = contexts.groupBy("w2", "c1").agg(F.max("depth").alias("depth"))
    unseen = contexts.drop("c1").join(words_after(last, bigrams, words, c0), "w2").where(
        F.col("place") <= F.col("depth")).select("w1", "w2", "w3", "prob")
    unseen = unseen.join(seen, ["w1", "w2", "w3"], "left_anti")
    return rank_next_words(seen.unionByName(unseen)).where(F.col("rank") <= k).select(
        "w1", "w2", "rank", "w3", "prob")
