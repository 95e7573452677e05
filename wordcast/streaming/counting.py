"""Streaming counts: word counts with the corpus total, and triple counts.

Corpus lines arrive as Parquet files in a landing folder.  Each query parses
them exactly like the batch jobs (bad lines skipped) and stores the sums of every
micro-batch once; readers add them up.  A restart resumes where it stopped.  Lines are
summed whatever their year, so late corrections for old years simply add to
their n-gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast import schemas
from wordcast.functions.text import TOTAL_WORD, ngram_tokens
from wordcast.operators.records import ngram_prefix
from wordcast.sources.corpus import parse_lines
from wordcast.streaming.tables import read_sums, sums_sink


def corpus_line_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines ``(key, value)`` of Parquet files arriving under ``source``
    (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.CORPUS_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def word_total_rows(records: DataFrame) -> DataFrame:
    """``(w, weight)``: each distinct word of a record with its count, and one
    ``*`` row per record with the count times its number of distinct words."""
    words = F.array_distinct(F.array_remove(ngram_tokens(F.col("ngram")), TOTAL_WORD))
    with_words = records.select(F.col("match_count").alias("m"), words.alias("_w"))
    entries = F.concat(
        F.transform("_w", lambda w: F.struct(w.alias("w"), F.col("m").alias("weight"))),
        F.array(F.struct(F.lit(TOTAL_WORD).alias("w"),
                         (F.col("m") * F.size("_w")).alias("weight"))))
    return with_words.where(F.size("_w") > 0).select(F.inline(entries))


def _start(weights: DataFrame, table_root: str, checkpoint: str, name: str,
           keys: list[str], schema, available_now: bool = True) -> StreamingQuery:
    writer = (weights.writeStream.outputMode("append")
              .foreachBatch(sums_sink(table_root, keys, "cnt", schema))
              .option("checkpointLocation", checkpoint)
              .queryName(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_word_counts(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep ``(w, cnt)`` current, including the ``*`` row holding the corpus total."""
    records = parse_lines(corpus_line_stream(spark, source, max_files_per_trigger), 1)
    return _start(word_total_rows(records).withColumnRenamed("weight", "cnt"), table_root, checkpoint, "word_counts", ["w"], schemas.UNIGRAMS,
                  available_now)


def read_word_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Word counts and the ``*`` row, which is 0 before the first word arrives."""
    counts = read_sums(spark, table_root, ["w"], "cnt", schemas.UNIGRAMS)
    nothing = spark.createDataFrame([(TOTAL_WORD, 0)], schemas.UNIGRAMS)
    return counts.unionByName(nothing.join(counts.where(F.col("w") == TOTAL_WORD), "w", "left_anti"))


def start_trigram_counts(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``(w1, w2, w3, cnt)`` current."""
    records = parse_lines(corpus_line_stream(spark, source, max_files_per_trigger), 3)
    weights = ngram_prefix(records, 3).drop("key").withColumnRenamed("match_count", "cnt")
    return _start(weights, table_root, checkpoint, "trigram_counts", ["w1", "w2", "w3"],
                  schemas.TRIGRAMS, available_now)


def read_trigram_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return read_sums(spark, table_root, ["w1", "w2", "w3"], "cnt", schemas.TRIGRAMS)
