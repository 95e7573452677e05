"""The years in which a word's share of all text shifts.

Each word's years are split into spans of steady use.  A span with share p of
the word's occurrences and share q of all text is worth ``p ln(p / q)``, so that
splitting pays where the rate differs; every span costs a fixed amount, so that
chance does not make one.  The best split is found exactly, from the last year
back.  Words are spread over all tasks; a word's years are bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_COST = 0.05
WORDS_AT_ONCE = 50
SAME = 1e-12  # Scores this near each other are ties.


def span_starts(counts: np.ndarray, totals: np.ndarray, cost: float = SPAN_COST) -> list[list[int]]:
    """Where the spans of the best split begin, for each row (a word) of ``counts``.

    Among equally good splits the one with the fewest spans counts, then the
    one whose spans begin earliest.
    """
    words, size = counts.shape
    none, row = np.zeros((words, 1)), np.arange(words)
    own = np.hstack([none, np.cumsum(counts, axis=1)]) / counts.sum(axis=1, keepdims=True)
    everyone = np.concatenate([[0], np.cumsum(totals, dtype=float)]) / totals.sum()
    best, spans = np.zeros((words, size + 1)), np.zeros((words, size + 1), int)
    following = np.full((words, size), size)
    for start in range(size - 1, -1, -1):
        p, q = own[:, start + 1:] - own[:, [start]], everyone[start + 1:] - everyone[start]
        worth = p * (np.log(np.maximum(p, 1e-300)) - np.log(q)) - cost + best[:, start + 1:]
        ties = worth >= worth.max(axis=1, keepdims=True) - SAME
        fewest = np.where(ties, spans[:, start + 1:], size + 1)
        chosen = fewest.argmin(axis=1)
        best[:, start], spans[:, start] = worth[row, chosen], fewest[row, chosen] + 1
        following[:, start] = start + 1 + chosen
    found = []
    for next_start in following.tolist():
        starts = [0]
        while next_start[starts[-1]] < size:
            starts.append(next_start[starts[-1]])
        found.append(starts)
    return found


def _shifts(years: Column, counts: Column, all_years: Column, totals: Column,
            cost: float) -> Column:
    """Every span but the first, with the word's rate before and in it."""
    @F.pandas_udf("array<struct<year:int,rate_before:double,rate_after:double>>")
    def of_words(years: pd.Series, counts: pd.Series, all_years: pd.Series,
                 totals: pd.Series) -> pd.Series:
        found = []
        for first in range(0, len(years), WORDS_AT_ONCE):
            calendar, total = all_years.iloc[0], totals.iloc[0].astype(float)  # As for all words.
            part = slice(first, first + WORDS_AT_ONCE)
            table = np.zeros((len(years[part]), len(calendar)))
            for row, own_years, own in zip(table, years[part], counts[part]):
                row[np.searchsorted(calendar, own_years)] = own
            for row, starts in zip(table, span_starts(table, total, cost)):
                rates = 1e6 * np.add.reduceat(row, starts) / np.add.reduceat(total, starts)
                found.append([{"year": calendar[start], "rate_before": before, "rate_after": after}
                              for start, before, after in zip(starts[1:], rates, rates[1:])])
        return pd.Series(found, dtype=object)
    return of_words(years, counts, all_years, totals)


def usage_changes(by_year: DataFrame, cost: float = SPAN_COST) -> DataFrame:
    """``(w, year, rate_before, rate_after)`` for each year in which a word's use shifts.

    ``by_year`` holds ``(w, year, cnt)``; rows without a year do not matter and
    negative counts are taken as 0.  Rates are occurrences per million words.
    """
    counts = by_year.where("year is not null and cnt > 0")
    year = F.sort_array(F.collect_list(F.struct("year", "cnt")))
    totals = counts.groupBy("year").agg(F.sum("cnt").alias("cnt")).agg(year).scalar()
    words = counts.groupBy("w").agg(year.alias("own")).withColumn("all", totals)
    return words.select("w", F.inline(_shifts(
        F.col("own.year"), F.col("own.cnt"), F.col("all.year"), F.col("all.cnt"), cost)))
