"""Find the known context that a request with a typing error most likely meant.

Two words differ by one edit (a character added, removed or replaced) only if
they are equal after at most one character is removed from each.  So both the
asked and the known contexts are indexed by one word as it is and the other
with any one character removed, and an equi-join on these keys finds all near
contexts without comparing every request with every context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(word: Column) -> Column:
    """The word, and the word without each one of its characters."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: F.concat(
        F.substr(word, F.lit(1), i), F.substr(word, i + 2))))


def _sides(contexts: DataFrame) -> DataFrame:
    """Two rows per context ``(w1, w2)``: one word to keep, the other one open to an edit."""
    first, second = F.lower("w1"), F.lower("w2")
    return contexts.select("*", F.inline(F.array(
        F.struct(F.lit(1).alias("place"), second.alias("same"), first.alias("open")),
        F.struct(F.lit(2).alias("place"), first.alias("same"), second.alias("open")))))


def _keyed(sides: DataFrame) -> DataFrame:
    return sides.withColumn("variant", F.explode(shortened(F.col("open")))).withColumn(
        "key", F.xxhash64("place", "same", "variant")).drop("variant")


def corrected_contexts(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``(w1, w2, k1, k2)``: for each asked context the near known one, if any.

    ``asked`` holds ``(w1, w2)`` and ``known`` also the number of times ``cnt``
    each context was seen.  In lower case, a near context has one word in common
    and the other within one edit.  One that differs only in case goes first,
    then the most frequent one, then text order.
    """
    asked, known = _sides(asked), _sides(known)
    # Only contexts that share a word with a request need an index.
    known = known.join(asked.select("place", "same").distinct(), ["place", "same"], "left_semi")
    a, b = _keyed(asked).alias("a"), _keyed(known).alias("b")
    near = a.join(b, F.expr("a.key = b.key and a.place = b.place and a.same = b.same")).where(
        F.levenshtein("a.open", "b.open") <= 1)
    order = F.struct((F.col("a.open") != F.col("b.open")).alias("edited"),
                     (-F.col("cnt")).alias("seen"), F.col("b.w1").alias("k1"),
                     F.col("b.w2").alias("k2"))
    return near.groupBy("a.w1", "a.w2").agg(F.min(order).alias("best")).select(
        "w1", "w2", "best.k1", "best.k2")
