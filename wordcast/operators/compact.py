"""The best next words of every context in few bytes, and lookups in these files.

``contexts`` has one row per context: a 64-bit hash instead of its words, and for
each suggestion the number of the word and the logarithm of its score in steps.
``words`` holds every suggested word once.  Rows are sorted by hash, so that
Parquet stores small differences instead of whole numbers.

A context that is not in the files matches only if its hash equals that of
another, which for a billion contexts happens once in 10**10 lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators.ranking import numbered_in_order
from wordcast.session import written

# Scores are rounded to steps of this much in their natural logarithm: within 1%.
SCORE_STEP = 0.0195
# Keeps the step numbers of all scores above 0, so that their sign can tell that of the score.
FIRST_STEP = 40_000
ROWS_PER_FILE = 1_000_000
SMALL_FILES = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0",
               "parquet.enable.dictionary": "false"}


def score_code(prob: Column) -> Column:
    """A score as a whole number: 0 for 0, else its step with the sign of the score."""
    step = F.round(F.log(F.abs(prob)) / SCORE_STEP) + FIRST_STEP
    return F.when(prob == 0, 0).otherwise(F.signum(prob) * step).cast("int")


def score_of_code(code: Column) -> Column:
    return F.when(code == 0, 0.0).otherwise(
        F.signum(code) * F.exp((F.abs(code) - FIRST_STEP) * SCORE_STEP))


def context_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "w1", "w2")


def _write(rows: DataFrame, key: str, count: int, folder: str) -> None:
    files = count // ROWS_PER_FILE + 1
    rows.repartitionByRange(files, key).sortWithinPartitions(key).write.options(
        **SMALL_FILES).parquet(folder)


def write_compact(top: DataFrame, folder: str) -> None:
    """Write ``top`` (w1, w2, rank, w3, prob) as ``contexts``, ``words`` and ``seed``.

    If two contexts have the same hash, another seed is taken, so every
    context of the table is answered with its own words.
    """
    top = written(top, "top-next-words")
    words = written(numbered_in_order(top.select("w3").distinct(), ["w3"], "word"), "words")
    contexts = top.select("w1", "w2").distinct()
    count, seed = contexts.count(), 0
    while contexts.select(context_hash(seed).alias("hash")).distinct().count() < count:
        seed += 1
    suggestion = F.struct("rank", F.col("word").cast("int").alias("word"),
                          score_code(F.col("prob")).alias("score"))
    # Grouped by the hash alone: it is the same as grouping by the context.
    rows = top.join(words, "w3").groupBy(context_hash(seed).alias("hash")).agg(
        F.sort_array(F.collect_list(suggestion)).alias("next")).select(
        "hash", F.col("next.word").alias("words"), F.col("next.score").alias("scores"))
    _write(rows, "hash", count, f"{folder}/contexts")
    _write(words.select(F.col("word").cast("int").alias("word"), "w3"), "word", words.count(),
           f"{folder}/words")
    top.sparkSession.range(seed, seed + 1, numPartitions=1).write.parquet(f"{folder}/seed")


def look_up(spark: SparkSession, folder: str, contexts: DataFrame) -> DataFrame:
    """``(w1, w2, rank, w3, prob)`` of the distinct ``contexts``, from the files alone."""
    seed = spark.read.schema("id long").parquet(f"{folder}/seed").first()["id"]
    stored = spark.read.schema("hash long, words array<int>, scores array<int>").parquet(
        f"{folder}/contexts")
    words = spark.read.schema("word int, w3 string").parquet(f"{folder}/words")
    asked = contexts.select("w1", "w2").distinct().withColumn("hash", context_hash(seed))
    found = asked.join(stored, "hash").select(
        "w1", "w2", F.posexplode(F.arrays_zip("words", "scores")).alias("place", "next"))
    return found.select("w1", "w2", (F.col("place") + 1).alias("rank"),
                        F.col("next.words").alias("word"),
                        score_of_code(F.col("next.scores")).alias("prob")).join(
        words, "word").select("w1", "w2", "rank", "w3", "prob")
