"""Running totals over tables of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.llm.tables import stored


def with_total_before(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str,
                      name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the earlier rows of the same group.

    The table is sorted over all tasks and written, a file for each range of
    the order.  A file's rows then only need their total within the file and
    that of the group in earlier files, so even a group with most of the rows
    is spread.  Rows that agree in group and order share a file; they are
    numbered in no fixed order.
    """
    keys = [*groups, *order]
    sorted_ = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys), "running")
    # Part files are named in the order of their ranges.
    rows = sorted_.select("*", F.col("_metadata.file_name").alias("_file"))
    files = rows.groupBy(*groups, "_file").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_file").rowsBetween(
        Window.unboundedPreceding, -1)
    files = stored(files.withColumn("_earlier", F.coalesce(
        F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"), "running-files")
    inside = Window.partitionBy("_file", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return rows.join(files, [*groups, "_file"]).withColumn(
        name, F.col("_earlier") + F.col("_inside")).drop("_file", "_earlier", "_inside")
