"""Schemas of the tables the jobs read and write."""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Raw corpus lines as delivered: a record key and one tab-separated text line
# 'ngram<TAB>year<TAB>match_count<TAB>page_count<TAB>volume_count'.
CORPUS_LINES = StructType([
    StructField("key", LongType(), False),
    StructField("value", StringType(), True),
])

# Lookup requests sent by clients.
CONTEXT_REQUESTS = StructType([
    StructField("request_id", LongType(), False),
    StructField("phrase", StringType(), True),
    StructField("requested_at", TimestampType(), True),
])

# Documents of raw text.
DOCUMENTS = StructType([
    StructField("doc_id", LongType(), False),
    StructField("text", StringType(), True),
])

RECORDS = StructType([
    StructField("n", IntegerType(), False),
    StructField("key", LongType(), False),
    StructField("ngram", StringType(), True),
    StructField("year", IntegerType(), True),
    StructField("match_count", LongType(), True),
])

UNIGRAMS = StructType([StructField("w", StringType()), StructField("cnt", LongType())])
BIGRAMS = StructType([StructField("w1", StringType()), StructField("w2", StringType()),
                      StructField("cnt", LongType())])
TRIGRAMS = StructType([StructField("w1", StringType()), StructField("w2", StringType()),
                       StructField("w3", StringType()), StructField("cnt", LongType())])

PAIR_COUNTS = StructType([
    StructField("w1", StringType()), StructField("w2", StringType()),
    StructField("w3", StringType()), StructField("role", StringType()),
    StructField("p1", StringType()), StructField("p2", StringType()),
    StructField("pair_cnt", LongType()),
])

SCORES = StructType([
    StructField("w1", StringType()), StructField("w2", StringType()),
    StructField("w3", StringType()), StructField("prob", DoubleType()),
])

MODEL = StructType([
    StructField("w1", StringType()), StructField("w2", StringType()),
    StructField("w3", StringType()), StructField("prob", DoubleType()),
    StructField("rank", IntegerType()),
])

COUNTS_BY_LENGTH = StructType([
    StructField("n", IntegerType()), StructField("w1", StringType()),
    StructField("w2", StringType()), StructField("w3", StringType()),
    StructField("cnt", LongType()),
])

UNIGRAM_TABLE = StructType([
    StructField("w", StringType()), StructField("cnt", LongType()),
    StructField("is_total", BooleanType()),
])
