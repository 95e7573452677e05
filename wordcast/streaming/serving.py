"""Streaming model refresh and streaming request answers.

``start_model_refresh`` reads the three corpora as streams, keeps word, pair
and triple sums in one stateful aggregation, stores each micro-batch's
changes, and after every micro-batch rebuilds the model from the stored
counts and publishes it as a new version.  Readers of the published model
(``read_published``) always see one complete model of some prefix of the
input, never a mix.

``start_request_answers`` joins arriving requests with a fixed table of top
next words and appends the answers to a Parquet sink.  The file sink commits
each micro-batch in its metadata log, so after a restart no answer is lost or
written twice.  Requests are answered whatever their timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast import schemas
from wordcast.functions.text import TOTAL_WORD, ngram_tokens
from wordcast.operators.records import ngram_prefix
from wordcast.operators.requests import answer_requests
from wordcast.plans.incremental import count_tables
from wordcast.plans.model import next_word_model
from wordcast.sources import storage
from wordcast.sources.corpus import parse_lines
from wordcast.streaming.counting import corpus_line_stream
from wordcast.streaming.tables import COMPACT_EVERY, compact, read_sums, write_sums


def _length_rows(lines: DataFrame, n: int) -> DataFrame:
    """Rows ``(n, w1, w2, w3, weight)`` a record adds to the counts."""
    records = parse_lines(lines, n)
    none = F.lit(None).cast("string")
    if n == 1:
        words = F.array_distinct(F.array_remove(ngram_tokens(F.col("ngram")), TOTAL_WORD))
        return records.select(F.lit(1).alias("n"), F.explode(words).alias("w1"),
                              none.alias("w2"), none.alias("w3"),
                              F.col("match_count").alias("weight"))
    prefixes = ngram_prefix(records, n)
    w3 = F.col("w3") if n == 3 else none
    return prefixes.select(F.lit(n).alias("n"), "w1", "w2", w3.alias("w3"),
                           F.col("match_count").alias("weight"))


COUNT_KEYS = ["n", "w1", "w2", "w3"]


def read_stream_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    return read_sums(spark, counts_root, COUNT_KEYS, "cnt", schemas.COUNTS_BY_LENGTH)


def publish_model(spark: SparkSession, counts_root: str, model_root: str) -> str:
    """Rebuild the model from the stored counts and publish it."""
    model = next_word_model(count_tables(read_stream_counts(spark, counts_root)))
    return storage.publish_version(
        spark, model_root, lambda folder: model.write.parquet(folder))


def read_published(spark: SparkSession, model_root: str) -> DataFrame:
    folder = storage.latest_version(spark, model_root)
    if folder is None:
        return spark.createDataFrame([], schemas.MODEL)
    return spark.read.schema(schemas.MODEL).parquet(folder)


def start_model_refresh(spark: SparkSession, sources: dict[int, str], counts_root: str,
                        model_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True, refresh_every: int = 1) -> StreamingQuery:
    """Keep counts of the three corpora current and republish the model.

    The model is rebuilt after every ``refresh_every`` micro-batches;
    :func:`publish_model` brings it up to date at any other time.
    """
    rows = None
    for n in (1, 2, 3):
        part = _length_rows(corpus_line_stream(spark, sources[n], max_files_per_trigger), n)
        rows = part if rows is None else rows.unionByName(part)
    weights = rows.withColumnRenamed("weight", "cnt")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write_sums(batch, batch_id, counts_root, COUNT_KEYS, "cnt")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact(batch.sparkSession, counts_root, COUNT_KEYS, "cnt", schemas.COUNTS_BY_LENGTH)
        if (batch_id + 1) % refresh_every == 0:
            publish_model(batch.sparkSession, counts_root, model_root)

    writer = (weights.writeStream.outputMode("append").foreachBatch(refresh)
              .option("checkpointLocation", checkpoint).queryName("model_refresh"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def request_stream(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.CONTEXT_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_request_answers(spark: SparkSession, source: str, top_words: DataFrame,
                          answers_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Answer arriving requests from ``top_words`` ``(w1, w2, rank, w3, prob)``."""
    answers = answer_requests(request_stream(spark, source, max_files_per_trigger), top_words)
    writer = (answers.writeStream.outputMode("append").format("parquet")
              .option("path", answers_path).option("checkpointLocation", checkpoint)
              .queryName("request_answers"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
