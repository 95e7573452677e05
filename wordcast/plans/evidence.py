"""Queries that expose the joins and scores behind the model, step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators import scoring
from wordcast.plans.model import CountTables, corpus_count_tables, score_counts
from wordcast.plans.model_sql import COUNT_TABLES_CTE, MODEL_CTE
from wordcast.sources.corpus import CorpusTables


def _counts(spark: SparkSession, folder: str) -> CountTables:
    return corpus_count_tables(spark, CorpusTables.in_folder(folder))


def trigram_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each counted triple expanded into its prefix and suffix pair."""
    return scoring.trigram_pairs(_counts(spark, folder).trigrams)


def join_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every triple and role whose pair has a count, with the count."""
    counts = _counts(spark, folder)
    return scoring.join_pair_counts(counts.trigrams, counts.bigrams)


def gather_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triple count and both pair counts on one row (staged route)."""
    counts = _counts(spark, folder)
    pair_counts = scoring.join_pair_counts(counts.trigrams, counts.bigrams)
    return scoring.gather_pair_counts(counts.trigrams, pair_counts)


def attach_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gathered pair counts plus the counts of w2 (c1) and w3 (n1)."""
    counts = _counts(spark, folder)
    pair_counts = scoring.join_pair_counts(counts.trigrams, counts.bigrams)
    gathered = scoring.gather_pair_counts(counts.trigrams, pair_counts)
    return scoring.attach_word_counts(gathered, counts.unigrams).select(
        "w1", "w2", "w3", "n3", "c2", "n2", "c1", "n1")


def trigram_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """All six counts of every scorable triple."""
    counts = _counts(spark, folder)
    return scoring.trigram_evidence(counts.trigrams, counts.bigrams, counts.unigrams, counts.c0())


def scorable_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    counts = _counts(spark, folder)
    return scoring.scorable_trigrams(counts.trigrams, counts.bigrams, counts.unigrams)


def unscorable_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    counts = _counts(spark, folder)
    return scoring.unscorable_trigrams(counts.trigrams, counts.bigrams, counts.unigrams)


def interpolation_weights(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.interpolation_weights(trigram_evidence(spark, folder)).select(
        "w1", "w2", "w3", "n3", "n2", "k2", "k3")


def score_trigrams(spark: SparkSession, folder: str) -> DataFrame:
    return score_counts(_counts(spark, folder))


def format_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.format_scores(score_counts(_counts(spark, folder)))


PAIR_COUNTS_CTE = r"""
trigram_pairs AS (
    SELECT w1, w2, w3, cnt, 'prefix' AS role, w1 AS p1, w2 AS p2 FROM trigrams
    UNION ALL SELECT w1, w2, w3, cnt, 'suffix' AS role, w2 AS p1, w3 AS p2 FROM trigrams
),
pair_counts AS (
    SELECT t.w1, t.w2, t.w3, t.role, t.p1, t.p2, b.cnt AS pair_cnt
    FROM trigram_pairs t JOIN bigrams b ON b.w1 = t.p1 AND b.w2 = t.p2
),
gathered AS (
    SELECT t.w1, t.w2, t.w3, t.cnt AS n3, p.pair_cnt AS c2, s.pair_cnt AS n2
    FROM trigrams t
    JOIN pair_counts p ON p.w1 = t.w1 AND p.w2 = t.w2 AND p.w3 = t.w3 AND p.role = 'prefix'
    JOIN pair_counts s ON s.w1 = t.w1 AND s.w2 = t.w2 AND s.w3 = t.w3 AND s.role = 'suffix'
)
"""

TRIGRAM_PAIRS_SQL = (f"WITH {COUNT_TABLES_CTE}, {PAIR_COUNTS_CTE} "
                     "SELECT w1, w2, w3, cnt, role, p1, p2 FROM trigram_pairs")

JOIN_PAIR_COUNTS_SQL = (f"WITH {COUNT_TABLES_CTE}, {PAIR_COUNTS_CTE} "
                        "SELECT w1, w2, w3, role, p1, p2, pair_cnt FROM pair_counts")

GATHER_PAIR_COUNTS_SQL = (f"WITH {COUNT_TABLES_CTE}, {PAIR_COUNTS_CTE} "
                          "SELECT w1, w2, w3, n3, c2, n2 FROM gathered")

ATTACH_WORD_COUNTS_SQL = f"""WITH {COUNT_TABLES_CTE}, {PAIR_COUNTS_CTE}
SELECT g.w1, g.w2, g.w3, g.n3, g.c2, g.n2, u2.cnt AS c1, u3.cnt AS n1
FROM gathered g JOIN unigrams u2 ON u2.w = g.w2 JOIN unigrams u3 ON u3.w = g.w3"""

TRIGRAM_EVIDENCE_SQL = (f"WITH {MODEL_CTE} "
                        "SELECT w1, w2, w3, n3, c2, n2, c1, n1, c0 FROM evidence")

SCORABLE_TRIGRAMS_SQL = f"""WITH {COUNT_TABLES_CTE}
SELECT t.w1, t.w2, t.w3, t.cnt FROM trigrams t
WHERE EXISTS (SELECT 1 FROM bigrams b WHERE b.w1 = t.w1 AND b.w2 = t.w2)
  AND EXISTS (SELECT 1 FROM bigrams b WHERE b.w1 = t.w2 AND b.w2 = t.w3)
  AND EXISTS (SELECT 1 FROM unigrams u WHERE u.w = t.w2)
  AND EXISTS (SELECT 1 FROM unigrams u WHERE u.w = t.w3)"""

UNSCORABLE_TRIGRAMS_SQL = f"""WITH {COUNT_TABLES_CTE},
flags AS (
    SELECT t.w1, t.w2, t.w3, t.cnt,
           NOT EXISTS (SELECT 1 FROM bigrams b WHERE b.w1 = t.w1 AND b.w2 = t.w2) AS no_prefix,
           NOT EXISTS (SELECT 1 FROM bigrams b WHERE b.w1 = t.w2 AND b.w2 = t.w3) AS no_suffix,
           NOT EXISTS (SELECT 1 FROM unigrams u WHERE u.w = t.w2) AS no_w2,
           NOT EXISTS (SELECT 1 FROM unigrams u WHERE u.w = t.w3) AS no_w3
    FROM trigrams t
)
SELECT * FROM flags WHERE no_prefix OR no_suffix OR no_w2 OR no_w3"""

INTERPOLATION_WEIGHTS_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, n3, n2, k2, k3 FROM weights"

SCORE_TRIGRAMS_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob FROM scores"

FORMAT_SCORES_SQL = (f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob, "
                     "printf('%.6f', round(prob, 6)) AS prob_text FROM scores")
