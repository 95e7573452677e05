"""Words that are used alike: they share much of what stands next to them.

The overlap of two words is the number of neighbours they share, divided by the
number that at least one of them has.  Comparing all words with each other is not
needed: of each word's neighbours, the one with the smallest hash is the same for
two words as often as they overlap.  Words that agree in two such minima in a row
are compared exactly, and there are enough rows (bands) of minima that a pair just
above the least overlap is missed one time in a hundred.

Many more pairs agree by chance than overlap enough, so such pairs are never
stored or shuffled.  The words are dealt into blocks of limited size, and every two
blocks meet in one group, which finds the agreeing pairs and compares them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.session import written

BANDS = 200
NEIGHBOURS_AT_ONCE = 10_000
# The most words and neighbours of a block, on average.
BLOCK_WORDS = 4_000
BLOCK_NEIGHBOURS = 2_000_000


def _multipliers(bands: int) -> np.ndarray:
    """Odd factors, two per band, the same in every task."""
    return np.random.default_rng(1).integers(0, 1 << 63, 2 * bands, np.uint64) * np.uint64(2) + \
        np.uint64(1)


def band_keys(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One key per band, made of its two minima over a word's hashed neighbours."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), NEIGHBOURS_AT_ONCE):
        mixed = hashes[start:start + NEIGHBOURS_AT_ONCE, None] * factors
        # The low bits of a product depend on few bits of the hash.
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        least = np.minimum(least, mixed.min(axis=0))
    return least[::2] * np.uint64(3) + least[1::2]


def _bands(hashes: Column, bands: int) -> Column:
    @F.pandas_udf("array<int>")
    def of_words(column: pd.Series) -> pd.Series:
        factors = _multipliers(bands)
        # Half of each key is enough: pairs that agree by chance are compared and dropped.
        return pd.Series([(band_keys(np.asarray(own, np.int64).view(np.uint64), factors)
                           >> np.uint64(32)).astype(np.uint32).view(np.int32) for own in column],
                         dtype=object)
    return of_words(hashes)


def neighbours(trigrams: DataFrame, least: int) -> DataFrame:
    """``(w, near)``: the distinct words on either side of each middle word, as hashes.

    Left and right ones are marked, so they differ.  Words with fewer than ``least``
    are left out.  A word has at most two neighbours per word of the vocabulary,
    however much text there is.  Hashes have 64 bits: among a million neighbours, any
    two are mistaken for one with odds of 1 in 30 million.
    """
    sides = F.explode(F.array(F.xxhash64(F.lit("<"), "w1"), F.xxhash64(F.lit(">"), "w3")))
    return trigrams.select(F.col("w2").alias("w"), sides.alias("near")).distinct().groupBy(
        "w").agg(F.collect_list("near").alias("near")).where(F.size("near") >= least)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of all ranges, one range after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def agreeing(keys1: np.ndarray, keys2: np.ndarray) -> np.ndarray:
    """Which words of two blocks agree in a band: a row per word of the first block."""
    found = np.zeros((len(keys1), len(keys2)), bool)
    for own, other in zip(keys1.T, keys2.T, strict=True):
        order = np.argsort(other)
        start, end = (np.searchsorted(other, own, side, sorter=order) for side in ("left", "right"))
        found[np.repeat(np.arange(len(own)), end - start), order[_ranges(start, end)]] = True
    return found


def _compare(least_overlap: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pairs_of_blocks(blocks: tuple, words: pd.DataFrame) -> pd.DataFrame:
        block1, block2 = (words[words["block"] == block] for block in blocks)
        parts = []
        if len(block1) and len(block2):
            found = agreeing(np.stack(block1["keys"]), np.stack(block2["keys"]))
            if blocks[0] == blocks[1]:
                found = np.triu(found, 1)
            sizes1, sizes2 = (block["near"].map(len).to_numpy() for block in (block1, block2))
            near2 = np.concatenate(block2["near"].to_list())
            holder = np.repeat(np.arange(len(block2)), sizes2)
            order = np.argsort(near2)
            near2, holder = near2[order], holder[order]
            names1, names2 = block1["w"].to_numpy(), block2["w"].to_numpy()
            for i, near in enumerate(block1["near"]):
                others = np.flatnonzero(found[i])
                if len(others):
                    held = holder[_ranges(np.searchsorted(near2, near, "left"),
                                          np.searchsorted(near2, near, "right"))]
                    shared = np.bincount(held, minlength=len(block2))[others]
                    overlap = shared / (sizes1[i] + sizes2[others] - shared)
                    enough = overlap >= least_overlap
                    parts.append(pd.DataFrame({"word1": names1[i], "word2": names2[others[enough]],
                                               "overlap": overlap[enough]}))
        return pd.concat(parts) if parts else pd.DataFrame(
            {"word1": [], "word2": [], "overlap": []})
    return pairs_of_blocks


def words_used_alike(trigrams: DataFrame, least_neighbours: int = 10, least_overlap: float = 0.15,
                     bands: int = BANDS) -> DataFrame:
    """``(word1, word2, overlap)`` of words with much the same neighbours.

    Every overlap is exact; about one pair in a hundred just above the least
    overlap is missed, and fewer of those that share more.
    """
    near = written(neighbours(trigrams, least_neighbours), "surroundings")
    size = near.agg(F.count("*").alias("words"),
                    F.coalesce(F.sum(F.size("near")), F.lit(0)).alias("near")).first()
    blocks = 1 + max(size.words // BLOCK_WORDS, size.near // BLOCK_NEIGHBOURS)
    words = written(near.select("w", F.pmod(F.xxhash64("w"), F.lit(blocks)).cast("int").alias(
        "block"), "near", _bands(F.col("near"), bands).alias("keys")), "surrounding-bands")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = words.select("*", other.alias("other")).select(
        F.least("block", "other").alias("block1"), F.greatest("block", "other").alias("block2"),
        "w", "block", "near", "keys")
    pairs = met.groupBy("block1", "block2").applyInPandas(
        _compare(least_overlap), "word1 string, word2 string, overlap double")
    return pairs.select(F.least("word1", "word2").alias("word1"),
                        F.greatest("word1", "word2").alias("word2"), "overlap")
