"""Repeated stretches of a sequence of numbers, found by doubling their length."""

from __future__ import annotations

import numpy as np


def repeated(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers: equal for equal pairs, -1 for pairs that occur once."""
    numbers = np.full(len(first), -1, np.int64)
    both = np.flatnonzero((first >= 0) & (second >= 0))
    if len(both):
        pairs = first[both] * (int(second[both].max()) + 1) + second[both]
        _, inverse, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        numbers[both[again]] = inverse[again]
    return numbers


def lengthened(grams: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """From numbers of the stretches of one size to those of a longer one.

    ``grams`` has an element for each start; equal stretches have equal numbers,
    and -1 marks a stretch that occurs nowhere else.
    """
    while size < wanted:  # A stretch is known by its first and its last part.
        step = min(size, wanted - size)
        grams, size = repeated(grams[:-step], grams[step:]), size + step
    return grams
