"""Approximate queries over the corpora: distinct n-grams, top words, pair-count
lookups from a sketch, and word-frequency quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import records as record_ops
from wordcast.operators import sketches
from wordcast.operators.counts import bigram_counts, word_counts
from wordcast.sources.corpus import CorpusTables, read_records

# Words reported by approx_top_words hold about this share of C0 or more.
TOP_WORD_SHARE = 0.005

WORD_FREQUENCY_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _records(spark: SparkSession, folder: str, n: int) -> DataFrame:
    return read_records(spark, CorpusTables.in_folder(folder).path(n), n)


def approx_distinct_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated numbers of distinct words, pairs and triples."""
    words = record_ops.unigram_tokens(_records(spark, folder, 1))
    pairs = record_ops.ngram_prefix(_records(spark, folder, 2), 2)
    triples = record_ops.ngram_prefix(_records(spark, folder, 3), 3)
    parts = [
        words.agg(sketches.approx_distinct(["w"]).alias("d")).select(
            F.lit(1).alias("n"), "d"),
        pairs.agg(sketches.approx_distinct(["w1", "w2"]).alias("d")).select(
            F.lit(2).alias("n"), "d"),
        triples.agg(sketches.approx_distinct(["w1", "w2", "w3"]).alias("d")).select(
            F.lit(3).alias("n"), "d"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(F.col("n").cast("int"), F.col("d").cast("double").alias("approx_distinct"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent words, found with bounded memory per task."""
    tokens = record_ops.unigram_tokens(_records(spark, folder, 1))
    hitters = sketches.heavy_hitters(tokens, "w", "match_count", TOP_WORD_SHARE)
    return hitters.select(F.col("item").alias("w"), "est_cnt")


def approx_pair_count_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts answered from a count-min sketch, for every counted pair."""
    pairs = record_ops.ngram_prefix(_records(spark, folder, 2), 2)
    sketch = sketches.count_min_sketch(pairs, ["w1", "w2"], "match_count")
    lookups = bigram_counts(pairs).select("w1", "w2")
    return sketches.count_min_estimates(sketch, lookups, ["w1", "w2"])


def approx_word_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the per-word counts."""
    counts = word_counts(record_ops.unigram_tokens(_records(spark, folder, 1)))
    return sketches.frequency_quantiles(counts, "cnt", WORD_FREQUENCY_QUANTILES)
