"""Streaming queries over a folder of corpus tables, run until the input is
processed.

Each reads its tables as streams from the folder, runs the streaming query
with an ``availableNow`` trigger (all input present at start, in as many
micro-batches as it takes, then stop) and returns the table it maintains.
Checkpoints and stored tables go to a fresh folder under the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators import ranking
from wordcast.plans.model import model_of_folder
from wordcast.plans.model_sql import MODEL_CTE
from wordcast.plans.lookups import ANSWER_CONTEXT_REQUESTS_SQL
from wordcast.plans.jobs import WORD_TABLE_SQL
from wordcast.session import new_work_dir
from wordcast.streaming import counting, serving


def table_source(folder: str, table: str) -> str:
    """A streaming source reading one table file of the folder."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def streaming_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-word-counts")
    query = counting.start_word_counts(spark, table_source(folder, "gram1_lines"),
                                       f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return counting.read_word_counts(spark, f"{work}/table")


def streaming_trigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-trigram-counts")
    query = counting.start_trigram_counts(spark, table_source(folder, "gram3_lines"),
                                          f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return counting.read_trigram_counts(spark, f"{work}/table")


def streaming_model_refresh(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-model")
    sources = {n: table_source(folder, f"gram{n}_lines") for n in (1, 2, 3)}
    query = serving.start_model_refresh(spark, sources, f"{work}/counts", f"{work}/model",
                                        f"{work}/checkpoint")
    query.awaitTermination()
    return serving.read_published(spark, f"{work}/model")


def streaming_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "stream-answers")
    top = ranking.top_next_words(model_of_folder(spark, folder), 5)
    top.write.parquet(f"{work}/top_words")
    query = serving.start_request_answers(spark, table_source(folder, "context_requests"),
                                          spark.read.parquet(f"{work}/top_words"),
                                          f"{work}/answers", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/answers").select(
        "request_id", "rank", "w1", "w2", "w3", "prob")


STREAMING_WORD_COUNTS_SQL = WORD_TABLE_SQL

STREAMING_TRIGRAM_COUNTS_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, cnt FROM trigrams"

STREAMING_MODEL_REFRESH_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob, rank FROM model"

STREAMING_REQUEST_ANSWERS_SQL = ANSWER_CONTEXT_REQUESTS_SQL
