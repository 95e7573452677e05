"""Answering next-word lookups for client request phrases.

A phrase is answerable when it splits on white space into exactly two words;
the words are compared with the model's by exact text.  The answer join is an
equi-join on the context: when many requests ask for the same hot context,
adaptive execution splits that skewed partition of the request side and
replicates the (at most k) model rows it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import whitespace_tokens

REASON_NULL = "null"
REASON_BLANK = "blank"
REASON_ONE_WORD = "one_word"
REASON_TOO_MANY = "too_many_words"
REASON_UNSEEN = "unseen"


def tokenised_requests(requests: DataFrame, *keep: str) -> DataFrame:
    """``(request_id, w1, w2, problem)`` and the columns ``keep``; ``problem`` is null for
    two-word phrases."""
    tokens = whitespace_tokens(F.col("phrase"))
    with_tokens = requests.select("request_id", *keep, "phrase", tokens.alias("_tokens"))
    size = F.size("_tokens")
    problem = (F.when(F.col("phrase").isNull(), F.lit(REASON_NULL))
               .when(size == 0, F.lit(REASON_BLANK))
               .when(size == 1, F.lit(REASON_ONE_WORD))
               .when(size >= 3, F.lit(REASON_TOO_MANY)))
    return with_tokens.select(
        "request_id", *keep,
        F.when(size == 2, F.get("_tokens", 0)).alias("w1"),
        F.when(size == 2, F.get("_tokens", 1)).alias("w2"),
        problem.alias("problem"))


def requested_contexts(requests: DataFrame) -> DataFrame:
    """Distinct two-word contexts asked for."""
    return (tokenised_requests(requests).where(F.col("problem").isNull())
            .select("w1", "w2").distinct())


def answer_requests(requests: DataFrame, top_words: DataFrame) -> DataFrame:
    """One row per answerable request and top next word:
    ``(request_id, rank, w1, w2, w3, prob)``."""
    asked = tokenised_requests(requests).where(F.col("problem").isNull()) \
        .select("request_id", "w1", "w2")
    return (asked.join(top_words.select("w1", "w2", "rank", "w3", "prob"), ["w1", "w2"], "inner")
            .select("request_id", "rank", "w1", "w2", "w3", "prob"))


def flagged_requests(requests: DataFrame, model_contexts: DataFrame, *by: str) -> DataFrame:
    """Requests counted by ``by``, and ``reason``: why they get no suggestion, else null.

    Equal phrases are counted before the join, so neither the unusable phrases
    nor a popular context are many rows in it.
    """
    asked = tokenised_requests(requests, *by).groupBy(*by, "w1", "w2", "problem").agg(
        F.count(F.lit(1)).alias("requests"))
    seen = model_contexts.select("w1", "w2").distinct().withColumn("_seen", F.lit(True))
    reason = F.coalesce(F.col("problem"), F.when(F.col("_seen").isNull(), F.lit(REASON_UNSEEN)))
    return (asked.join(seen, ["w1", "w2"], "left").groupBy(*by, reason.alias("reason"))
            .agg(F.sum("requests").alias("requests")))


def unanswered_requests(requests: DataFrame, model_contexts: DataFrame) -> DataFrame:
    """Requests that get no suggestion, counted per reason."""
    return flagged_requests(requests, model_contexts).where("reason is not null")


def requests_by_hour(requests: DataFrame, model_contexts: DataFrame) -> DataFrame:
    """Requests and unanswered ones per UTC hour in which they were made.

    Requests without a time form one row with a null hour.
    """
    micros = F.unix_micros("requested_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    flagged = flagged_requests(requests.withColumn("hour", hour), model_contexts, "hour")
    unanswered = F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("requests"))), F.lit(0))
    return flagged.groupBy("hour").agg(
        F.sum("requests").alias("requests"), unanswered.alias("unanswered")).withColumn(
        "unanswered_share", F.col("unanswered") / F.col("requests"))
