"""Compact lookup files: same words as the model, near scores, few bytes."""

from __future__ import annotations

import math

import pytest

from conftest import data_dir
from wordcast.operators import compact
from wordcast.plans.lookups import publish_compact_model
from wordcast.plans.model import top_next_words
from wordcast.sources.storage import size_in_bytes

TOP = "w1 string, w2 string, rank int, w3 string, prob double"


def by_rank(df):
    return {(r.w1, r.w2, r.rank): (r.w3, r.prob) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_files_answer_like_the_model(spark, tmp_path, scale):
    found = by_rank(publish_compact_model(spark, data_dir(scale), str(tmp_path)))
    expected = by_rank(top_next_words(spark, data_dir(scale)))
    assert found.keys() == expected.keys()
    for key, (word, prob) in expected.items():
        assert found[key][0] == word and math.isclose(found[key][1], prob, rel_tol=0.01)
    size = spark.read.parquet(str(tmp_path / "report")).first()["bytes"]
    assert size == size_in_bytes(spark, str(tmp_path / "model"))
    letters = sum(len(word.encode()) for word in {word for word, _ in expected.values()})
    assert 0 < size <= 12 * len(expected) + letters + 65536


def test_odd_scores_and_words(spark, tmp_path):
    # Made up: scores below 0 come from corrections in the corpus.
    rows = [("a", "b", 1, "x" * 100_000, 19047.5), ("a", "b", 2, "שָׁלוֹם", 1e-300), ("a", "b", 3, "X", 0.0),
            ("a", "b", 4, "x", -0.25), ("ab", "", 1, "x", 1.0)]
    compact.write_compact(spark.createDataFrame(rows, TOP), str(tmp_path))
    asked = spark.createDataFrame([("a", "b"), ("a", "b"), ("ab", ""), ("", "ab"), ("b", "a")],
                                  "w1 string, w2 string")
    found = by_rank(compact.look_up(spark, str(tmp_path), asked))
    assert {key: word for key, (word, _) in found.items()} == {r[:3]: r[3] for r in rows}
    assert all(math.isclose(found[r[:3]][1], r[4], rel_tol=0.01) for r in rows)


def test_empty_model(spark, tmp_path):
    compact.write_compact(spark.createDataFrame([], TOP), str(tmp_path))
    asked = spark.createDataFrame([("a", "b")], "w1 string, w2 string")
    assert compact.look_up(spark, str(tmp_path), asked).count() == 0
