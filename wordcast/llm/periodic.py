"""Find periodic runs in texts: stretches that say the same few words again and again.

A run is a stretch of words with smallest period q (words q apart are the same)
that is at least four periods and six words long and cannot be extended.  Runs
are found by seeds: in a run, at least ``max(6 - q, 3 q)`` words in a row equal
the words q further on.  So for periods up to that number, an index of word
sequences of this guaranteed length finds every run, and, as the sequence is
not shorter than the period, its next occurrence in the same text is exactly one
period away.  Only neighbouring occurrences are therefore looked at, never all
pairs, however often a phrase is repeated.  A seed is extended along its lag to
both sides; a table with the furthest word covered per lag keeps the later seeds
of a run from being extended again.

A task needs the words of a few texts as numbers, nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.sequences import lengthened

LEAST_WORDS = 6
LEAST_PERIODS = 4
WORDS_AT_ONCE = 200_000
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and lags of sequences that occur again after at most their own length."""
    grams, size = words, 1
    least, wanted = 1, LEAST_WORDS - 1
    while wanted < len(words):
        grams, size = lengthened(grams, size, wanted), wanted
        places = np.flatnonzero(grams >= 0)
        if not len(places):
            return
        places = places[np.argsort(grams[places], kind="stable")]
        lags = np.diff(places)
        longest = 1 if least == 1 else wanted
        near = (np.diff(grams[places]) == 0) & (lags >= least) & (lags <= longest)
        order = np.argsort(places[:-1][near])
        yield places[:-1][near][order], lags[near][order]
        least = longest + 1
        wanted = (LEAST_PERIODS - 1) * least


def _same_for(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements two arrays of one length have in common from their start."""
    start, step = 0, 16
    while start < len(left):
        differ = np.flatnonzero(left[start:start + step] != right[start:start + step])
        if len(differ):
            return start + int(differ[0])
        start, step = start + step, 2 * step
    return len(left)


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of numbers, by start, then period."""
    found = []
    for places, lags in _seeds(words):
        covered: dict[int, int] = {}
        for place, lag in zip(places.tolist(), lags.tolist()):
            if place < covered.get(lag, 0):
                continue
            end = place + _same_for(words[place:len(words) - lag], words[place + lag:])
            start = place - _same_for(words[:place][::-1], words[lag:place + lag][::-1])
            covered[lag] = end
            if end + lag - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found.append((start, end + lag - start, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of several texts as numbers; texts have no number in common."""
    numbers, used = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers += [known.setdefault(word, used + len(known)) for word in words]
        used += len(known)
    return np.array(numbers, np.int64)


def _results(texts: list[list[bytes]]) -> Iterator[tuple[int, list, str]]:
    """Words, runs and collapsed text of each text, all searched at once."""
    runs, at, start = runs_of(_numbered(texts)), 0, 0
    for words in texts:
        end, own = start + len(words), []
        while at < len(runs) and runs[at][0] < end:
            own.append((runs[at][0] - start, *runs[at][1:]))
            at += 1
        kept = words
        if own:
            drop = np.zeros(len(words), bool)
            for first, length, period in own:
                drop[first + period:first + length] = True
            kept = [words[i] for i in np.flatnonzero(~drop)]
        yield len(words), own, b" ".join(kept).decode("utf-8", "replace")
        start = end


def runs_and_rest(text: Column) -> Column:
    """``n_words``, ``runs`` and the ``collapsed`` text, where each run is said only once."""
    names = ["n_words", "runs", "collapsed"]

    @F.pandas_udf(FOUND)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, waiting, size = [], [], 0
            for text in texts:
                waiting.append((text or "").encode("utf-8", "replace").split())
                size += len(waiting[-1])
                if size >= WORDS_AT_ONCE:
                    rows += _results(waiting)
                    waiting, size = [], 0
            rows += _results(waiting)
            yield pd.DataFrame([(n, [dict(zip(("start", "length", "period"), run))
                                     for run in runs], rest) for n, runs, rest in rows],
                               columns=names)
    return of_texts(text)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document ``(doc_id, text)`` and its text without repetitions.

    Words are runs of characters other than ASCII white space.  A word is left
    out of ``collapsed`` if a run holds it after the run's first period; the
    others are joined by single spaces.  Null and empty texts have no words and
    no runs, repeated rows give equal rows, other columns are ignored, and an
    empty table gives an empty one.  Time grows with a text's length times its
    logarithm, also for one very long text of a single word.
    """
    return docs.select("doc_id", runs_and_rest(F.col("text")).alias("found")).select(
        "doc_id", "found.*")


def summarised_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the rest.

    Among runs of equal length the first one counts, then that with the smaller
    period.  The four columns on it are null for a document without runs.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"),
        (-run["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words")
