"""Words used alike, compared with an exact search of all pairs."""

from __future__ import annotations

import itertools
import random

from conftest import data_dir
from wordcast.operators import surroundings
from wordcast.operators.surroundings import words_used_alike
from wordcast.plans.counting import trigram_counts

TRIPLES = "w1 string, w2 string, w3 string, cnt long"


def all_pairs(rows, least_neighbours=10, least_overlap=0.15):
    near = {}
    for w1, w2, w3 in rows:
        near.setdefault(w2, set()).update([("left", w1), ("right", w3)])
    near = {w: own for w, own in near.items() if len(own) >= least_neighbours}
    overlaps = {(a, b): len(near[a] & near[b]) / len(near[a] | near[b])
                for a, b in itertools.combinations(sorted(near), 2)}
    return {pair: overlap for pair, overlap in overlaps.items() if overlap >= least_overlap}


def check(found, rows):
    expected = all_pairs(rows)
    found = {(r.word1, r.word2): r.overlap for r in found.collect()}
    assert found.items() <= expected.items()
    assert len(found) >= 0.95 * len(expected) > 0


def test_corpus_pairs(spark):
    counts = trigram_counts(spark, data_dir("sf0.01"))
    check(words_used_alike(counts), [(r.w1, r.w2, r.w3) for r in counts.collect()])


def test_pairs_near_the_limit(spark):
    rng = random.Random(4)
    # Made-up words: each draws its neighbours from a window of a common list.
    rows = [(f"l{start + rng.randrange(40)}", f"w{word:03d}", f"r{start + rng.randrange(40)}", 1)
            for word in range(150) for start in [rng.randrange(300)] for _ in range(25)]
    check(words_used_alike(spark.createDataFrame(rows + rows[:50], TRIPLES)),
          [row[:3] for row in rows])


def test_words_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(surroundings, "BLOCK_WORDS", 100)
    counts = trigram_counts(spark, data_dir("sf0.1"))
    check(words_used_alike(counts), [(r.w1, r.w2, r.w3) for r in counts.collect()])


def test_few_neighbours_and_empty_tables(spark):
    few = [("a", w, str(i), 1) for w in "xy" for i in range(8)]
    assert words_used_alike(spark.createDataFrame(few, TRIPLES)).count() == 0
    enough = [("a", w, str(i), 1) for w in "xy" for i in range(9)]
    assert [tuple(r) for r in words_used_alike(spark.createDataFrame(enough, TRIPLES)).collect()] \
        == [("x", "y", 1.0)]
    assert words_used_alike(spark.createDataFrame([], TRIPLES)).count() == 0
