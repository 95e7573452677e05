"""Queries on phrases: strong word pairs per decade, and continuations of contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.functions.scoring import rounded_score
from wordcast.operators.collocations import strongest_collocations
from wordcast.operators.records import ngram_prefix
from wordcast.operators.requests import requested_contexts
from wordcast.operators.scoring import trigram_evidence, with_score
from wordcast.plans.lookups import REQUEST_TOKENS_CTE, read_requests
from wordcast.plans.model import corpus_count_tables, model_of_folder
from wordcast.plans.model_sql import CORPUS_RECORDS_CTE, MODEL_CTE
from wordcast.session import written
from wordcast.sources.corpus import CorpusTables, read_records


def collocations_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 strongest collocations of each decade."""
    records = read_records(spark, CorpusTables.in_folder(folder).gram2, 2)
    dated = ngram_prefix(records, 2, keep_year=True).where("year is not null")
    pairs = dated.groupBy((F.col("year") - F.col("year") % 10).alias("decade"), "w1", "w2").agg(
        F.sum("match_count").alias("cnt"))
    # Four uses: written once, instead of four scans of the corpus.
    return strongest_collocations(written(pairs, "pairs-by-decade"), 100)


def best_continuations(model: DataFrame, length: int, k: int, contexts: DataFrame) -> DataFrame:
    """The ``k`` most likely phrases of ``length`` words after each context.

    ``model`` holds ``(w1, w2, w3, prob)``; the result ``(w1, w2, rank, next,
    prob)`` has the words as an array.  A phrase that is among the best of its
    context is also among the best after its first word.  So the best phrases
    are built from the end, and a context brings at most ``k`` rows into the
    next join, however many phrases follow it.  Only contexts that can be reached
    from the given ones take part.
    """
    steps = []
    for _ in range(length):
        reached = written(model.join(contexts, ["w1", "w2"], "left_semi"), "phrase-steps")
        steps.append(reached)
        contexts = reached.select(F.col("w2").alias("w1"), F.col("w3").alias("w2")).distinct()
    best = None
    for step in reversed(steps):
        if best is None:
            phrases = step.select("w1", "w2", F.array("w3").alias("next"), "prob")
        else:
            rest = best.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                               F.col("next").alias("_rest"), F.col("prob").alias("_prob"))
            phrases = step.join(rest, ["w2", "w3"]).select(
                "w1", "w2", F.concat(F.array("w3"), "_rest").alias("next"),
                (F.col("prob") * F.col("_prob")).alias("prob"))
        order = Window.partitionBy("w1", "w2").orderBy(F.desc("prob"), "next")
        best = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("w1", "w2", "rank", "next", "prob")


def continue_request_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The five most likely three-word continuations of each requested context."""
    model = written(model_of_folder(spark, folder), "model")
    contexts = requested_contexts(read_requests(spark, CorpusTables.in_folder(folder).requests))
    best = best_continuations(model, 3, 5, contexts)
    words = [F.get("next", i).alias(name) for i, name in enumerate(("w3", "w4", "w5"))]
    return best.select("w1", "w2", "rank", *words, "prob")


def fill_missing_word(spark: SparkSession, folder: str) -> DataFrame:
    """The five likeliest words between each pair of outer words ``(w1, w3)``.

    A middle word weighs how often it follows w1, times how likely w3 is then.
    All triples with the same outer words meet in one task, at most one per
    word of the vocabulary.
    """
    counts = corpus_count_tables(spark, CorpusTables.in_folder(folder))
    scored = with_score(trigram_evidence(counts.trigrams, counts.bigrams, counts.unigrams,
                                         counts.c0()))
    outer = Window.partitionBy("w1", "w3")
    rows = scored.select("w1", "w3", "w2", (F.col("c2") * F.col("prob")).alias("weight"))
    rows = rows.withColumn("total", F.sum("weight").over(outer)).where("total > 0").withColumn(
        "share", F.col("weight") / F.col("total"))
    order = outer.orderBy(rounded_score(F.col("share")).desc(), "w2")
    return rows.withColumn("rank", F.row_number().over(order)).where("rank <= 5").select(
        "w1", "w3", "rank", "w2", "share")


COLLOCATIONS_BY_DECADE_SQL = f"""WITH {CORPUS_RECORDS_CTE},
pairs AS (SELECT year - year % 10 AS decade, w1, w2, CAST(sum(match_count) AS BIGINT) AS cnt
          FROM bigram_prefixes WHERE year IS NOT NULL GROUP BY ALL),
sums AS (SELECT *, CAST(cnt AS DOUBLE) AS o,
                CAST(sum(cnt) OVER (PARTITION BY decade, w1) AS DOUBLE) AS a,
                CAST(sum(cnt) OVER (PARTITION BY decade, w2) AS DOUBLE) AS b,
                CAST(sum(cnt) OVER (PARTITION BY decade) AS DOUBLE) AS n FROM pairs),
rated AS (
    SELECT decade, w1, w2, cnt, a * b / n AS expected, round(2 * (
        o * ln(o / (a * b / n))
        + CASE WHEN a - o > 0 THEN (a - o) * ln((a - o) / (a * (n - b) / n)) ELSE 0 END
        + CASE WHEN b - o > 0 THEN (b - o) * ln((b - o) / ((n - a) * b / n)) ELSE 0 END
        + CASE WHEN n - a - b + o > 0
               THEN (n - a - b + o) * ln((n - a - b + o) / ((n - a) * (n - b) / n)) ELSE 0 END
    ), 3) AS llr FROM sums WHERE o > 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY llr DESC, w1, w2)
                          AS INTEGER) AS rank FROM rated WHERE cnt > expected AND llr > 0)
SELECT decade, rank, w1, w2, cnt, expected, llr FROM ranked WHERE rank <= 100"""

CONTINUE_REQUEST_PHRASES_SQL = f"""WITH {MODEL_CTE}, {REQUEST_TOKENS_CTE},
asked AS (SELECT DISTINCT w1, w2 FROM requests WHERE problem IS NULL),
phrases AS (
    SELECT a.w1, a.w2, a.w3, b.w3 AS w4, c.w3 AS w5, a.prob * (b.prob * c.prob) AS prob
    FROM asked JOIN model a ON a.w1 = asked.w1 AND a.w2 = asked.w2
    JOIN model b ON b.w1 = a.w2 AND b.w2 = a.w3
    JOIN model c ON c.w1 = b.w2 AND c.w2 = b.w3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY w1, w2
                          ORDER BY prob DESC, w3, w4, w5) AS INTEGER) AS rank FROM phrases)
SELECT w1, w2, rank, w3, w4, w5, prob FROM ranked WHERE rank <= 5"""

FILL_MISSING_WORD_SQL = f"""WITH {MODEL_CTE},
weighed AS (SELECT m.w1, m.w3, m.w2, b.cnt * m.prob AS weight
            FROM model m JOIN bigrams b ON b.w1 = m.w1 AND b.w2 = m.w2),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY w1, w3) AS share,
                  sum(weight) OVER (PARTITION BY w1, w3) AS total FROM weighed),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY w1, w3 ORDER BY round(share, 6) DESC, w2)
                          AS INTEGER) AS rank FROM shares WHERE total > 0)
SELECT w1, w3, rank, w2, share FROM ranked WHERE rank <= 5"""
