"""What a newer corpus edition changes in the suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators.ranking import top_next_words
from wordcast.plans.model import build_count_tables, model_of_folder, next_word_model
from wordcast.plans.model_sql import CORPUS_RECORDS_CTE, MODEL_FROM_COUNTS_CTE
from wordcast.sources.corpus import CorpusTables, read_records


def suggestion_changes(old: DataFrame, new: DataFrame, k: int = 5) -> DataFrame:
    """Suggestions that enter, leave or move within the top ``k`` of a context."""
    sides = [top_next_words(model, k).select(
        "w1", "w2", "w3", F.col("rank").alias(f"{name}_rank"), F.col("prob").alias(f"{name}_prob"))
        for name, model in (("old", old), ("new", new))]
    return sides[0].join(sides[1], ["w1", "w2", "w3"], "full").where(
        ~F.col("old_rank").eqNullSafe(F.col("new_rank")))


def report_model_changes(spark: SparkSession, folder: str, before_year: int = 2008) -> DataFrame:
    """Changes from the model of records before a year to that of all records."""
    tables = CorpusTables.in_folder(folder)
    older = [read_records(spark, tables.path(n), n).where(F.col("year") < before_year)
             for n in (1, 2, 3)]
    return suggestion_changes(next_word_model(build_count_tables(*older)),
                              model_of_folder(spark, folder))


def _top_five_sql(condition: str) -> str:
    return f"""(WITH
unigrams AS (SELECT w, CAST(sum(match_count) AS BIGINT) AS cnt FROM unigram_tokens
             WHERE {condition} GROUP BY w),
bigrams AS (SELECT w1, w2, CAST(sum(match_count) AS BIGINT) AS cnt FROM bigram_prefixes
            WHERE {condition} GROUP BY w1, w2),
trigrams AS (SELECT w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS cnt FROM trigram_prefixes
             WHERE {condition} GROUP BY w1, w2, w3),
total AS (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS c0 FROM unigrams),
{MODEL_FROM_COUNTS_CTE} SELECT w1, w2, w3, rank, prob FROM model WHERE rank <= 5)"""


REPORT_MODEL_CHANGES_SQL = f"""WITH {CORPUS_RECORDS_CTE},
old_top AS {_top_five_sql("year < 2008")}, new_top AS {_top_five_sql("true")}
SELECT w1, w2, w3, o.rank AS old_rank, o.prob AS old_prob, n.rank AS new_rank, n.prob AS new_prob
FROM old_top o FULL JOIN new_top n USING (w1, w2, w3) WHERE o.rank IS DISTINCT FROM n.rank"""
