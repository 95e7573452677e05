"""Word pairs that occur together more often than their words' frequencies explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_likelihood_ratio(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Dunning's ratio of a pair from its count, those of its words, and all pairs."""
    def cell(observed: Column, row: Column, column: Column) -> Column:
        expected = row * column / total
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    both, first, second, total = (x.cast("double") for x in (both, first, second, total))
    return 2 * (cell(both, first, second) + cell(first - both, first, total - second)
                + cell(second - both, total - first, second)
                + cell(total - first - second + both, total - first, total - second))


def strongest_collocations(pairs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` strongest pairs per decade of ``(decade, w1, w2, cnt)``, one row a pair.

    The word totals are summed before they are joined, so a frequent word is
    one row on that side.  The last window keeps at most ``k`` rows a decade in
    each task before it shuffles.
    """
    first = pairs.groupBy("decade", "w1").agg(F.sum("cnt").alias("_first"))
    second = pairs.groupBy("decade", "w2").agg(F.sum("cnt").alias("_second"))
    total = pairs.groupBy("decade").agg(F.sum("cnt").alias("_total"))
    rows = (pairs.join(first, ["decade", "w1"]).join(second, ["decade", "w2"])
            .join(total, "decade"))
    expected = F.col("_first").cast("double") * F.col("_second") / F.col("_total")
    ratio = log_likelihood_ratio(*[F.col(c) for c in ("cnt", "_first", "_second", "_total")])
    rated = rows.select("decade", "w1", "w2", "cnt", expected.alias("expected"),
                        F.round(ratio, 3).alias("llr")).where("cnt > expected and llr > 0")
    order = Window.partitionBy("decade").orderBy(F.desc("llr"), "w1", "w2")
    return rated.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("decade", "rank", "w1", "w2", "cnt", "expected", "llr")
