"""Ranking next words, model orders and global line positions.

Ranks are computed per context with a window partitioned by ``(w1, w2)``:
each context is ranked inside one task.  Large tables come from a sort-merge
join on the context, already dealt that way, so the window needs no shuffle of
its own and a hot context stays in one task, with at most one row per distinct
word.  After a broadcast join a top-k filter runs before the shuffle instead.

Global positions (the line number of a row in a sorted listing) are computed
without a single-partition window: the rows are range-sorted in parallel and
written once as Parquet, and each row's position is the number of rows in
earlier part files (a table with one row per file) plus its row index inside
its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.scoring import rounded_score, score_text
from wordcast.session import new_work_dir


def context_order() -> list[Column]:
    """Within a context: rounded score descending, then w3 ascending."""
    return [rounded_score(F.col("prob")).desc(), F.col("w3").asc()]


def rank_next_words(scores: DataFrame) -> DataFrame:
    """Add ``rank`` (1-based) within each context (w1, w2)."""
    window = Window.partitionBy("w1", "w2").orderBy(*context_order())
    return scores.withColumn("rank", F.row_number().over(window))


def top_next_words(model: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best next words per context: ``(w1, w2, rank, w3, prob)``."""
    if "rank" not in model.columns:
        model = rank_next_words(model)
    return model.where(F.col("rank") <= k).select("w1", "w2", "rank", "w3", "prob")


def completions(model: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best next words that begin with ``typed``, for every beginning of one.

    A context and beginning have at most one row per word of the vocabulary;
    what cannot be among the best is dropped before the shuffle.
    """
    length = F.explode(F.sequence(F.lit(1), F.char_length("w3")))
    typed = model.select("w1", "w2", "w3", "prob", length.alias("length")).select(
        "w1", "w2", F.substring("w3", F.lit(1), F.col("length")).alias("typed"), "w3", "prob")
    order = Window.partitionBy("w1", "w2", "typed").orderBy(*context_order())
    return typed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "w1", "w2", "typed", "rank", "w3", "prob")


def distinct_scores(scored_text: DataFrame) -> DataFrame:
    """One row per distinct ``(w1, w2, w3, prob_text)``, prob parsed back from the text."""
    return (scored_text.select("w1", "w2", "w3", "prob_text").distinct()
            .withColumn("prob", F.col("prob_text").cast("double")))


def model_line(with_tab: bool = False) -> Column:
    """The listing line 'w1 w2 w3 0.dddddd', optionally followed by a tab."""
    parts = [F.col("w1"), F.col("w2"), F.col("w3"), score_text(F.col("prob"))]
    line = F.concat_ws(" ", *parts)
    return F.concat(line, F.lit("\t")) if with_tab else line


def probability_order() -> list[Column]:
    """The documented model order: context ascending, score descending, w3."""
    return [F.col("w1").asc(), F.col("w2").asc(), *context_order()]


def numbered_in_order(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` with ``name`` numbering its rows from 1 in ``order``.

    The rows are range-sorted in parallel and written once as a Parquet table
    under the checkpoint root.  Part files are named by partition number and
    partitions hold consecutive key ranges, so a row's position is the number
    of rows in the files before it plus its row index in its own file.  The
    offsets table has one row per file, a size bounded by the partition
    count, so it is broadcast.
    """
    spark = df.sparkSession
    table = new_work_dir(spark, "ordered")
    df.orderBy(*order).write.parquet(table)
    rows = spark.read.parquet(table).select(
        "*", F.col("_metadata.file_name").alias("_part_file"),
        F.col("_metadata.row_index").alias("_part_row"))
    per_file = rows.groupBy("_part_file").agg(F.count(F.lit(1)).alias("_part_rows"))
    offsets = per_file.withColumn(
        "_part_offset",
        F.coalesce(F.sum("_part_rows").over(
            Window.orderBy("_part_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (rows.join(F.broadcast(offsets.select("_part_file", "_part_offset")), "_part_file")
            .withColumn(name, (F.col("_part_offset") + F.col("_part_row") + 1).cast("long"))
            .drop("_part_file", "_part_row", "_part_offset"))


def with_running_total(df: DataFrame, order: list, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows up to this one in ``order``.

    As in :func:`numbered_in_order`, the rows are sorted in parallel, so a sum is
    that of earlier part files plus that of earlier rows in the same file.
    """
    table = new_work_dir(df.sparkSession, "running")
    df.orderBy(*order).write.parquet(table)
    rows = df.sparkSession.read.schema(df.schema).parquet(table).select(
        "*", F.col("_metadata.file_name").alias("_part_file"),
        F.col("_metadata.row_index").alias("_part_row"))
    before = Window.orderBy("_part_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part_file").agg(F.sum(value).alias("_sum")).select(
        "_part_file", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("_part_file").orderBy("_part_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.join(F.broadcast(offsets), "_part_file")
            .withColumn(name, F.col("_before") + F.sum(value).over(so_far))
            .drop("_part_file", "_part_row", "_before"))


def model_by_probability(model: DataFrame) -> DataFrame:
    """``(pos, w1, w2, w3, prob)`` numbered in the documented order."""
    rows = numbered_in_order(model.select("w1", "w2", "w3", "prob"), probability_order())
    return rows.select("pos", "w1", "w2", "w3", "prob")


def model_by_text_order(model: DataFrame) -> DataFrame:
    """``(pos, line)`` numbered by the byte order of the formatted line.

    Spark compares strings by their UTF-8 bytes, which is also code point
    order, so an ordinary sort on the line gives the byte order.
    """
    lines = model.select(model_line().alias("line"))
    return numbered_in_order(lines, [F.col("line").asc()]).select("pos", "line")
