"""The next-word model: counts from the three corpora, scores and ranks.

``build_count_tables`` turns the records of the 1-, 2- and 3-gram corpora into
word, pair and triple counts; ``next_word_model`` scores every scorable triple
and ranks the next words of each context.  Everything stays one lazy plan:
Spark pipelines the scans, partial aggregations, joins and the ranking
window, and re-uses shuffles that appear twice (the pair counts feed both
pair joins).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from wordcast.operators import counts as count_ops
from wordcast.operators import ranking, records, scoring
from wordcast.plans.model_sql import MODEL_CTE
from wordcast.sources.corpus import CorpusTables, read_records


@dataclass
class CountTables:
    """Word counts ``(w, cnt)``, pair counts ``(w1, w2, cnt)`` and triple counts."""

    unigrams: DataFrame
    bigrams: DataFrame
    trigrams: DataFrame

    def c0(self) -> Column:
        """The corpus total as a scalar subquery."""
        return count_ops.corpus_total_column(self.unigrams)


def build_count_tables(records1: DataFrame, records2: DataFrame,
                       records3: DataFrame) -> CountTables:
    """Counts from three record tables (one per corpus).

    Each corpus feeds only its own count: feeding one mixed-length table to all
    three would count the same text several times.
    """
    return CountTables(
        unigrams=count_ops.word_counts(records.unigram_tokens(records1)),
        bigrams=count_ops.bigram_counts(records.ngram_prefix(records2, 2)),
        trigrams=count_ops.trigram_counts(records.ngram_prefix(records3, 3)),
    )


def corpus_count_tables(spark: SparkSession, tables: CorpusTables,
                        strict: bool = False) -> CountTables:
    """Counts straight from the three corpus tables (bad lines skipped, or
    failing the job when ``strict``)."""
    return build_count_tables(read_records(spark, tables.gram1, 1, strict),
                              read_records(spark, tables.gram2, 2, strict),
                              read_records(spark, tables.gram3, 3, strict))


def score_counts(counts: CountTables) -> DataFrame:
    """``(w1, w2, w3, prob)`` for every scorable triple."""
    return scoring.score_trigrams(
        scoring.trigram_evidence(counts.trigrams, counts.bigrams, counts.unigrams, counts.c0()))


def next_word_model(counts: CountTables) -> DataFrame:
    """The ranked model ``(w1, w2, w3, prob, rank)``."""
    return ranking.rank_next_words(score_counts(counts)).select(
        "w1", "w2", "w3", "prob", "rank")


def model_of_folder(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The ranked model of the corpora in ``folder``, as one lazy plan."""
    return next_word_model(corpus_count_tables(spark, CorpusTables.in_folder(folder), strict))


# ---------------------------------------------------------------------------
# Queries over a folder holding gram1_lines, gram2_lines and gram3_lines.
# ---------------------------------------------------------------------------

def top_next_words(spark: SparkSession, folder: str) -> DataFrame:
    """The five most likely next words of every context."""
    return ranking.top_next_words(model_of_folder(spark, folder), 5)


def model_by_probability(spark: SparkSession, folder: str) -> DataFrame:
    """The model numbered in the documented listing order."""
    return ranking.model_by_probability(model_of_folder(spark, folder))


def model_by_text_order(spark: SparkSession, folder: str) -> DataFrame:
    """The model numbered in byte order of the formatted line."""
    return ranking.model_by_text_order(model_of_folder(spark, folder))


TOP_NEXT_WORDS_SQL = (f"WITH {MODEL_CTE} SELECT w1, w2, rank, w3, prob FROM model "
                      "WHERE rank <= 5")

MODEL_BY_PROBABILITY_SQL = f"""WITH {MODEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY w1, w2, round(prob, 6) DESC, w3) AS BIGINT) AS pos,
       w1, w2, w3, prob
FROM model"""

MODEL_BY_TEXT_ORDER_SQL = f"""WITH {MODEL_CTE},
lines AS (SELECT w1 || ' ' || w2 || ' ' || w3 || ' ' || printf('%.6f', round(prob, 6)) AS line
          FROM model)
SELECT CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS pos, line FROM lines"""

