"""Tab-separated text tables of the step-by-step job chain, written and read back.

Formats (``\\t`` is a tab; words are joined by single spaces):

==============  =======================================  ==========================
table           line                                     reader
==============  =======================================  ==========================
word counts     ``w\\tcnt``, plus ``*\\tC0``               :func:`read_unigram_table`
pair/triple     ``w1 w2\\tcnt`` or ``w1 w2 w3\\tcnt``       :func:`read_counts`
pair counts     ``w1 w2 w3\\tp1 p2 pair_cnt``              :func:`read_pair_counts`
scores          ``w1 w2 w3\\t0.dddddd``                    :func:`read_scores`
model listing   ``w1 w2 w3 0.dddddd\\t``                   :func:`read_listing`
==============  =======================================  ==========================

The files are plain UTF-8 lines written with ``DataFrame.write.text`` and read
with ``spark.read.text``: no quoting, so words starting with a double quote
and Hebrew text pass through unchanged, and counts are parsed as 64-bit.
Writers never overwrite: a target that already exists is an error.

A word may hold a line feed.  As no line starts with a space, a leading space
marks a line in which ``\\n`` stands for a line feed and ``\\b`` for a backslash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.scoring import score_text
from wordcast.functions.text import TOTAL_WORD, join_words
from wordcast.operators import ranking, scoring
from wordcast.operators.counts import corpus_total_column
from wordcast.session import checkpoint_root


def _tab(*parts: Column) -> Column:
    return F.concat_ws("\t", *parts)


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain text lines ``(value)`` of files or folders, no quoting or parsing.

    Only a line feed ends a line; a carriage return is part of a word.
    """
    return spark.read.text(paths, lineSep="\n")


def _on_one_line(value: Column) -> Column:
    marked = F.replace(F.replace(value, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))
    return F.when(F.contains(value, F.lit("\n")), F.concat(F.lit(" "), marked)).otherwise(value)


def _as_given(line: Column) -> Column:
    """The text that a stored line stands for."""
    plain = F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))
    return F.when(F.startswith(line, F.lit(" ")), F.substr(plain, F.lit(2))).otherwise(line)


def _write_lines(lines: DataFrame, path: str) -> None:
    lines.select(_on_one_line(F.col("value")).alias("value")).write.mode("errorifexists").text(path)


def _split_line(spark: SparkSession, path: str) -> DataFrame:
    """``(key_words, value)`` of each line: the parts before and after the tab."""
    raw = read_lines(spark, path)
    parts = F.split(_as_given(F.col("value")), "\t", 2)
    return raw.select(F.split(F.get(parts, 0), " ", -1).alias("_words"),
                      F.get(parts, 1).alias("_value"))


# --- word counts -------------------------------------------------------------

def unigram_lines(unigrams: DataFrame, c0: Column | None = None) -> DataFrame:
    """Word lines plus the ``*`` line holding the corpus total."""
    c0 = corpus_total_column(unigrams) if c0 is None else c0
    words = unigrams.select(_tab(F.col("w"), F.col("cnt").cast("string")).alias("value"))
    total = unigrams.sparkSession.range(1).select(
        _tab(F.lit(TOTAL_WORD), c0.cast("string")).alias("value"))
    return words.unionByName(total)


def write_unigram_table(unigrams: DataFrame, path: str, c0: Column | None = None) -> None:
    _write_lines(unigram_lines(unigrams, c0), path)


def read_unigram_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(w, cnt, is_total)``: every line, the ``*`` line marked as the total."""
    rows = _split_line(spark, path)
    return rows.select(F.get("_words", 0).alias("w"), F.col("_value").cast("long").alias("cnt"),
                       (F.get("_words", 0) == TOTAL_WORD).alias("is_total"))


def read_unigram_table(spark: SparkSession, path: str) -> tuple[DataFrame, Column]:
    """Word counts ``(w, cnt)`` and the corpus total as a scalar column."""
    rows = read_unigram_lines(spark, path)
    unigrams = rows.where(~F.col("is_total")).select("w", "cnt")
    total = rows.where(F.col("is_total")).agg(
        F.coalesce(F.max("cnt"), F.lit(0).cast("long"))).scalar()
    return unigrams, total


# --- pair and triple counts --------------------------------------------------

def count_lines(counts: DataFrame, n: int) -> DataFrame:
    words = ("w1", "w2", "w3")[:n]
    return counts.select(_tab(join_words(*words), F.col("cnt").cast("string")).alias("value"))


def write_counts(counts: DataFrame, n: int, path: str) -> None:
    """Write pair (n=2) or triple (n=3) counts."""
    _write_lines(count_lines(counts, n), path)


def read_counts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(n, w1, w2, w3, cnt)``; n is the number of words of the line, w3 null for pairs."""
    rows = _split_line(spark, path)
    n = F.size("_words")
    return rows.select(n.cast("int").alias("n"), F.get("_words", 0).alias("w1"),
                       F.get("_words", 1).alias("w2"),
                       F.when(n >= 3, F.get("_words", 2)).alias("w3"),
                       F.col("_value").cast("long").alias("cnt"))


def read_bigrams(spark: SparkSession, path: str) -> DataFrame:
    return read_counts(spark, path).where(F.col("n") == 2).select("w1", "w2", "cnt")


def read_trigrams(spark: SparkSession, path: str) -> DataFrame:
    return read_counts(spark, path).where(F.col("n") == 3).select("w1", "w2", "w3", "cnt")


# --- triples annotated with a pair count -------------------------------------

def pair_count_lines(pair_counts: DataFrame) -> DataFrame:
    value = F.concat_ws(" ", F.col("p1"), F.col("p2"), F.col("pair_cnt").cast("string"))
    return pair_counts.select(_tab(join_words("w1", "w2", "w3"), value).alias("value"))


def write_pair_counts(pair_counts: DataFrame, path: str) -> None:
    _write_lines(pair_count_lines(pair_counts), path)


def read_pair_count_rows(spark: SparkSession, path: str) -> DataFrame:
    """``(w1, w2, w3, p1, p2, pair_cnt)`` as stored; the role is not stored."""
    rows = _split_line(spark, path)
    value = F.split(F.col("_value"), " ", -1)
    return rows.select(F.get("_words", 0).alias("w1"), F.get("_words", 1).alias("w2"),
                       F.get("_words", 2).alias("w3"), F.get(value, 0).alias("p1"),
                       F.get(value, 1).alias("p2"), F.get(value, 2).cast("long").alias("pair_cnt"))


def read_pair_counts(spark: SparkSession, path: str) -> DataFrame:
    """Stored pair-count lines with their role recovered; lines matching
    neither end of their triple are dropped."""
    tagged = scoring.tag_pair_roles(read_pair_count_rows(spark, path))
    return tagged.select("w1", "w2", "w3", "role", "p1", "p2", "pair_cnt")


# --- scores ------------------------------------------------------------------

def score_lines(scores: DataFrame) -> DataFrame:
    return scores.select(_tab(join_words("w1", "w2", "w3"), score_text(F.col("prob")))
                         .alias("value"))


def write_scores(scores: DataFrame, path: str) -> None:
    _write_lines(score_lines(scores), path)


def read_score_text(spark: SparkSession, path: str) -> DataFrame:
    """``(w1, w2, w3, prob_text)`` as stored."""
    rows = _split_line(spark, path)
    return rows.select(F.get("_words", 0).alias("w1"), F.get("_words", 1).alias("w2"),
                       F.get("_words", 2).alias("w3"), F.col("_value").alias("prob_text"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """``(w1, w2, w3, prob)`` with prob parsed from its six-decimal text."""
    return read_score_text(spark, path).select(
        "w1", "w2", "w3", F.col("prob_text").cast("double").alias("prob"))


# --- the model listing -------------------------------------------------------

def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each batch as one compressed value."""
    for batch in batches:
        if len(batch):
            lines = "\n".join(batch.column(0).to_pylist()).encode("utf-8")
            yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(lines, 1)])], ["value"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch.column(0):
            lines = zlib.decompress(value.as_py()).decode("utf-8")
            yield pa.RecordBatch.from_arrays([pa.array([lines])], ["value"])


def write_listing(rows: DataFrame, order: list[Column], path: str,
                  single_file: bool = False) -> None:
    """Write ``rows`` (with w1, w2, w3, prob) as listing lines in ``order``.

    Without ``single_file`` every range partition writes its own part file;
    part files are named by partition number, so reading them in name order
    gives the lines in order.  With ``single_file`` the rows are sorted, formatted
    and packed into compressed blocks of lines in parallel; a checkpoint keeps
    these in order, and one task streams them into one file.
    """
    lines = rows.orderBy(*order).select(
        _on_one_line(ranking.model_line(with_tab=True)).alias("value"))
    if single_file:
        checkpoint_root(rows.sparkSession)
        blocks = lines.mapInArrow(_packed, "value binary").checkpoint(eager=True)
        lines = blocks.coalesce(1).mapInArrow(_unpacked, "value string")
    lines.write.mode("errorifexists").text(path)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, line)``: the lines of all files in name order, numbered from 1."""
    raw = read_lines(spark, path).select(
        _as_given(F.col("value")).alias("line"), F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    order = [F.col("_file"), F.col("_block"), F.col("_seq")]
    return ranking.numbered_in_order(raw, order).select("pos", "line")
