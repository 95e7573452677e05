"""Answers for contexts that the model does not know, on small made-up tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordcast.operators.corrections import corrected_contexts
from wordcast.operators.fallback import best_next_words


def test_nearest_context_is_found(spark):
    known = spark.createDataFrame(
        [("good", "day", 5), ("Good", "Day", 1), ("food", "day", 9), ("good", "dry", 9),
         ("ab", "x", 1), ("שלום", "עולם", 2)], "w1 string, w2 string, cnt long")
    asked = {("GOOD", "DAY"): ("good", "day"),  # Case alone goes before a more frequent edit.
             ("goood", "day"): ("good", "day"), ("ood", "day"): ("food", "day"),
             ("good", "dxy"): ("good", "dry"), ("ba", "x"): None, ("goood", "dayy"): None,
             ("שלוס", "עולם"): ("שלום", "עולם"), ("", "x"): None}
    found = corrected_contexts(spark.createDataFrame(list(asked), "w1 string, w2 string"), known)
    assert {(r.w1, r.w2): (r.k1, r.k2) for r in found.collect()} == {
        context: answer for context, answer in asked.items() if answer}


def test_all_words_are_candidates(spark):
    unigrams = spark.createDataFrame([("a", 6), ("b", 3), ("c", 1)], "w string, cnt long")
    bigrams = spark.createDataFrame([("a", "c", 5)], "w1 string, w2 string, cnt long")
    trigrams = spark.createDataFrame([("b", "a", "b", 4), ("b", "a", "gone", 9)],
                                     "w1 string, w2 string, w3 string, cnt long")
    asked = spark.createDataFrame([("x", "y"), ("b", "a"), ("x", "a")], "w1 string, w2 string")
    found = best_next_words(asked, trigrams, bigrams, unigrams, F.lit(10), 5).collect()
    words = {}
    for row in sorted(found, key=lambda r: (r.w1, r.w2, r.rank)):
        words.setdefault((row.w1, row.w2), []).append(row.w3)
    # After "a", the pair "a c" counts more than the frequent words.
    assert words == {("x", "y"): ["a", "b", "c"], ("x", "a"): ["c", "a", "b"],
                     ("b", "a"): ["c", "a", "b"]}
    assert {r.prob for r in found if (r.w1, r.w3) == ("x", "a") and r.w2 == "y"} == {0.25 * 6 / 10}
    assert best_next_words(asked, trigrams, bigrams, unigrams.limit(0), F.lit(0)).count() == 0
