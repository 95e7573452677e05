"""A small hand-made corpus with one case for each edge of the counting and
scoring rules, and the scores it must produce.

All words and counts are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# (ngram, year, match_count) per corpus.
GRAM1 = [("a", 2000, 6), ("a", 2001, 4), ("b", 2000, 8), ("c", 2000, 5),
         ("c c", 2001, 1), ("d e", 2000, 2), ("*", 2000, 99)]
GRAM2 = [("a b", 2000, 4), ("a b", 2001, 3), ("b c", 2000, 3), ("b c x", 2001, 1),
         ("b a", 2000, 1), ("b d", 2000, 1), ("b e", 2000, 1), ("b z", 2000, 1),
         ("a a", 2000, 2), ("* a", 2000, 1), ("a *", 2000, 1), ("a", 2000, 50)]
GRAM3 = [("a b c", 2000, 2), ("a b c x", 2001, 1), ("a b a", 2000, 1), ("a b d", 2000, 1),
         ("a b e", 2000, 1), ("a a a", 2000, 1), ("* a b", 2000, 1), ("a a *", 2000, 1),
         ("a b z", 2000, 1), ("c a b", 2000, 1), ("b c d", 2000, 1), ("a b", 2000, 50)]

WORD_COUNTS = {"a": 10, "b": 8, "c": 6, "d": 2, "e": 2}
C0 = 28

# (w1, w2, w3): (n3, c2, n2, c1, n1, prob rounded, rank), in documented order.
EXPECTED_MODEL = {
    ("*", "a", "b"): (1, 1, 7, 10, 8, 0.850898, 1),
    ("a", "a", "a"): (1, 2, 2, 10, 10, 0.407437, 1),
    ("a", "b", "c"): (3, 7, 4, 8, 6, 0.426289, 1),
    ("a", "b", "a"): (1, 7, 1, 8, 10, 0.168233, 2),
    ("a", "b", "d"): (1, 7, 1, 8, 2, 0.128840, 3),
    ("a", "b", "e"): (1, 7, 1, 8, 2, 0.128840, 4),
}


def line(ngram: str, year, count) -> str:
    return f"{ngram}\t{year}\t{count}\t1\t1"


def write_corpus(spark: SparkSession, folder: str, corpora: dict[int, list[tuple]],
                 extra_lines: dict[int, list] | None = None) -> str:
    """Write gram{n}_lines tables of (key, value) lines into ``folder``."""
    for n, rows in corpora.items():
        values = [line(*r) for r in rows] + list((extra_lines or {}).get(n, []))
        data = [(1000 * n + i, v) for i, v in enumerate(values)]
        (spark.createDataFrame(data, "key long, value string").coalesce(1)
         .write.parquet(os.path.join(folder, f"gram{n}_lines.parquet")))
    return folder


def golden_folder(spark: SparkSession, folder: str) -> str:
    return write_corpus(spark, folder, {1: GRAM1, 2: GRAM2, 3: GRAM3})
