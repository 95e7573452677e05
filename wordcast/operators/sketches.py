"""Approximate summaries of the counts, each computed in one pass.

* Distinct counts use the HyperLogLog sketch of Apache DataSketches
  (``hll_sketch_agg``): one fixed-size binary sketch per partition, merged
  without shuffling the keys.  Its buffer is a single binary value, so a
  precise sketch does not bloat generated code the way a wide HyperLogLog++
  register buffer does.
* Heavy hitters use the Misra-Gries summary.  Every task keeps at most ``k``
  counters (``mapInPandas`` over Arrow batches), so its memory is bounded;
  summaries of all tasks are merged by adding counters, which keeps the
  guarantee that an estimate undercounts by at most N/(k+1), N being the
  total weight.
* Pair counts are answered from a count-min sketch of ``depth x width``
  cells built with an ordinary aggregation; the sketch has a fixed size, so
  joining it to the lookups as a broadcast is safe at any data size.
* Quantiles of word frequency use ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Misra-Gries counters kept per task.  With k = 2000 an estimate is at most
# N/2001 (0.05% of the total weight) below the true count.
HEAVY_HITTER_COUNTERS = 2000

# Count-min sketch shape: width 4096 bounds the overestimate by e/4096 (about
# 0.07%) of the total count with probability 1 - exp(-depth) per lookup.
SKETCH_WIDTH = 4096
SKETCH_DEPTH = 7


# log2 of the HyperLogLog register count: 2^16 registers give a relative
# standard error of about 1.04 / 2^8 = 0.4%.
HLL_LG_K = 16


def approx_distinct(keys: list[str], lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct word tuples.

    Words never contain a space, so the words joined by spaces identify the
    tuple.
    """
    key = F.col(keys[0]) if len(keys) == 1 else F.concat_ws(" ", *keys)
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k))


def _misra_gries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            grouped = batch.groupby("item", sort=False)["weight"].sum()
            counters = counters.add(grouped, fill_value=0).astype("int64")
            if len(counters) > k:
                # Subtract the (k+1)-th largest counter from all and drop the
                # ones that fall to zero: at most k counters survive.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"item": counters.index.astype(object),
                            "est": counters.values.astype("int64")})
    return summarise


def heavy_hitters(items: DataFrame, item: str, weight: str, min_share: float,
                  k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Items whose weight share is about ``min_share`` or more: ``(item, est_cnt)``.

    Estimates fall short by at most ``1/(k+1)`` of the total weight.  An item is
    reported when its estimate reaches ``min_share - 1/(k+1)`` of that total, so with ``1/(k+1) < min_share / 2`` every item above
    ``min_share`` is reported and none below ``min_share / 2`` is.
    """
    pairs = items.select(F.col(item).cast("string").alias("item"),
                         F.col(weight).cast("long").alias("weight"))
    summaries = pairs.mapInPandas(_misra_gries(k), "item string, est long")
    merged = summaries.groupBy("item").agg(
        F.sum("est").alias("est"))
    # The total weight comes from a plain sum over the input, so the Python
    # summaries are computed once, for the merged counters only.
    total = pairs.agg(F.sum("weight")).scalar()
    threshold = total.cast("double") * F.lit(min_share - 1 / (k + 1))
    return (merged.where((F.col("est") > 0) & (F.col("est") >= threshold))
            .select(F.col("item"), F.col("est").cast("double").alias("est_cnt")))


def count_min_sketch(rows: DataFrame, keys: list[str], weight: str,
                     width: int = SKETCH_WIDTH, depth: int = SKETCH_DEPTH) -> DataFrame:
    """The sketch as ``(row, cell, total)``; at most ``width * depth`` rows."""
    return (_cells(rows, keys, width, depth, [F.col(weight).alias("_w")])
            .groupBy("row", "cell").agg(F.sum("_w").cast("long").alias("total")))


def _cells(rows: DataFrame, keys: list[str], width: int, depth: int,
           extra: list[Column]) -> DataFrame:
    hashed = rows.select(*keys, *extra, F.explode(F.sequence(F.lit(0), F.lit(depth - 1)))
                         .alias("row"))
    cell = F.pmod(F.xxhash64(F.col("row"), *[F.col(k) for k in keys]), F.lit(width))
    return hashed.withColumn("cell", cell)


def count_min_estimates(sketch: DataFrame, lookups: DataFrame, keys: list[str],
                        width: int = SKETCH_WIDTH, depth: int = SKETCH_DEPTH) -> DataFrame:
    """Estimated count of each lookup key: the minimum over the sketch rows."""
    cells = _cells(lookups.select(*keys), keys, width, depth, [])
    return (cells.join(F.broadcast(sketch), ["row", "cell"], "left")
            .groupBy(*keys).agg(F.min(F.coalesce("total", F.lit(0))).cast("long")
                                .alias("est_cnt")))


def sketch_shape(relative_error: float, failure_probability: float) -> tuple[int, int]:
    """Width and depth for an overestimate below ``relative_error`` of the total
    with probability ``1 - failure_probability``."""
    return (int(math.ceil(math.e / relative_error)),
            int(math.ceil(math.log(1.0 / failure_probability))))


def frequency_quantiles(values: DataFrame, column: str, quantiles: list[float],
                        accuracy: int = 10000) -> DataFrame:
    """``(q, value)`` with rank error at most 1/accuracy of the population."""
    approx = values.agg(F.percentile_approx(column, quantiles, accuracy).alias("_v"))
    return approx.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("_i") + 1)
        .alias("q"), F.col("value").cast("long").alias("value"))
