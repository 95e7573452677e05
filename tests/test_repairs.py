"""Interrupted updates, borderline heavy words, strict builds and unusual characters."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from wordcast.operators import sketches
from wordcast.plans import incremental
from wordcast.plans.build import write_model_build
from wordcast.sources import text_tables
from wordcast.sources.corpus import CorpusTables, line_check, read_corpora

LINES = "key long, value string"


def corpus(spark, ngrams):
    rows = [(i, f"{ngram}\t2000\t{count}\t1\t1") for i, (ngram, count) in enumerate(ngrams)]
    return spark.createDataFrame(rows, LINES)


def test_update_after_an_interrupted_one_equals_a_full_build(spark, tmp_path):
    first = {1: corpus(spark, [("a", 5), ("b", 4), ("c", 3)]),
             2: corpus(spark, [("a b", 3), ("b c", 2)]), 3: corpus(spark, [("a b c", 2)])}
    second = {1: corpus(spark, [("a", 1)]), 2: corpus(spark, [("a d", 1)]),
              3: corpus(spark, [("x y z", 1)])}
    counts, model, full = (str(tmp_path / name) for name in ("counts", "model", "full"))
    incremental.upsert_counts(spark, counts, first, "1")  # and no model update
    incremental.update_model(spark, counts, model, second, "2")
    incremental.build_model_store(spark, counts, full)
    rows = [sorted(map(tuple, incremental.read_model(spark, root).collect()))
            for root in (model, full)]
    assert rows[0] == rows[1] and len(rows[0]) == 1


def test_a_word_just_above_the_share_is_reported(spark):
    rows = [("heavy", 1030)] + [(f"w{i}", 100) for i in range(2000)]
    items = spark.createDataFrame(rows, "item string, weight long").coalesce(1)
    found = sketches.heavy_hitters(items, "item", "weight", 0.005)
    assert "heavy" in {row["item"] for row in found.collect()}


def test_strict_build_stops_on_a_folder_built_before(spark, tmp_path):
    for n, ngram in ((1, "a"), (2, "a b"), (3, "a b c")):
        good = corpus(spark, [(ngram, 2)])
        bad = spark.createDataFrame([(77, "no fields")] if n == 2 else [], LINES)
        good.union(bad).write.parquet(str(tmp_path / f"gram{n}_lines.parquet"))
    tables, out = CorpusTables.in_folder(str(tmp_path)), str(tmp_path / "out")
    write_model_build(spark, tables, out)
    with pytest.raises(PySparkException, match="key 77"):
        write_model_build(spark, tables, out, strict=True)


def test_an_empty_corpus_has_a_line_check_row(spark, tmp_path):
    for n in (1, 2, 3):
        spark.createDataFrame([], LINES).write.parquet(str(tmp_path / f"gram{n}_lines.parquet"))
    checks = line_check(read_corpora(spark, CorpusTables.in_folder(str(tmp_path))))
    assert sorted(map(tuple, checks.collect())) == [(n, 0, 0, True) for n in (1, 2, 3)]


def test_carriage_returns_and_line_feeds_survive(spark, tmp_path):
    given = [("a\rb", "c", 3), ("a\nb", "c\\n", 4)]
    rows = spark.createDataFrame(given, "w1 string, w2 string, cnt long")
    text_tables.write_counts(rows, 2, str(tmp_path / "counts"))
    back = text_tables.read_bigrams(spark, str(tmp_path / "counts")).collect()
    assert sorted(map(tuple, back)) == sorted(given)
