"""Counting: word, pair and triple totals, the corpus total and profiles.

Every count is a ``groupBy().agg(sum)``, which Spark runs as a partial
aggregation in the scan stage followed by a shuffle of the partial sums, the
same map-side combine that keeps hot keys cheap.  Counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.operators.records import WORD_COLUMNS


def _total(col: str) -> Column:
    return F.sum(col).cast("long")


def word_counts(tokens: DataFrame) -> DataFrame:
    """``(w, cnt)``: the summed match counts of the records holding each word."""
    return tokens.groupBy("w").agg(_total("match_count").alias("cnt"))


def corpus_total_column(unigrams: DataFrame) -> Column:
    """C0 as a scalar subquery: usable in any expression, computed once.

    The value is the sum of all word counts (0 for an empty corpus).
    """
    return unigrams.agg(F.coalesce(_total("cnt"), F.lit(0).cast("long"))).scalar()


def corpus_total(unigrams: DataFrame) -> DataFrame:
    """One row ``(c0)``."""
    return unigrams.agg(F.coalesce(_total("cnt"), F.lit(0).cast("long")).alias("c0"))


def ngram_counts(prefixes: DataFrame, n: int) -> DataFrame:
    """``(w1..wn, cnt)`` summed over records and years."""
    keys = list(WORD_COLUMNS[:n])
    return prefixes.groupBy(*keys).agg(_total("match_count").alias("cnt"))


def bigram_counts(prefixes: DataFrame) -> DataFrame:
    return ngram_counts(prefixes, 2)


def trigram_counts(prefixes: DataFrame) -> DataFrame:
    return ngram_counts(prefixes, 3)


def union_counts(bigrams: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Pair and triple counts in one table ``(n, w1, w2, w3, cnt)``."""
    pairs = bigrams.select(F.lit(2).alias("n"), "w1", "w2",
                           F.lit(None).cast("string").alias("w3"), "cnt")
    triples = trigrams.select(F.lit(3).alias("n"), "w1", "w2", "w3", "cnt")
    return pairs.unionByName(triples)


def counts_by_length(unigrams: DataFrame, bigrams: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Word, pair and triple counts in one table, unused words null."""
    words = unigrams.select(F.lit(1).alias("n"), F.col("w").alias("w1"),
                            F.lit(None).cast("string").alias("w2"),
                            F.lit(None).cast("string").alias("w3"), "cnt")
    return words.unionByName(union_counts(bigrams, trigrams))


def word_counts_by_year(tokens_with_year: DataFrame) -> DataFrame:
    """``(w, year, cnt)``; a null year is its own group."""
    return tokens_with_year.groupBy("w", "year").agg(_total("match_count").alias("cnt"))


def volume_by_year(records: DataFrame) -> DataFrame:
    """Per corpus and year: lines, occurrences and distinct n-gram texts."""
    return (records.groupBy("n", "year")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(_total("match_count"), F.lit(0).cast("long")).alias("occurrences"),
                 F.countDistinct("ngram").alias("distinct_ngrams"))
            .select(F.col("n").cast("int"), "year", "lines", "occurrences",
                    F.col("distinct_ngrams").cast("long")))


def repeated_lines(lines_by_corpus: DataFrame) -> DataFrame:
    """Line values delivered more than once per corpus, with their key range."""
    return (lines_by_corpus.where(F.col("value").isNotNull())
            .groupBy("n", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("key").alias("first_key"), F.max("key").alias("last_key"))
            .where(F.col("copies") >= 2)
            .select(F.col("n").cast("int"), "value", "copies", "first_key", "last_key"))
