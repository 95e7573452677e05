"""Shape of the physical plans: pruned scans, no Python in the data path, no
Cartesian products, shared shuffles re-used, a scalar corpus total."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from wordcast.plans import counting, model


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_model_plan(spark, folder, capsys):
    df = model.model_of_folder(spark, folder)
    df.collect()
    # After execution the plan shows the adaptive final plan.
    plan = _plan(df, capsys)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin", "PythonUDF"):
        assert banned not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "ReadSchema: struct<key" not in plan
    assert "ReusedExchange" in plan
    assert "Subquery" in plan


def test_count_plan_aggregates_partially_before_the_shuffle(spark, folder, capsys):
    plan = _plan(counting.trigram_counts(spark, folder), capsys)
    head = plan.split("\n\n")[0]
    # Partial and final aggregation around the one shuffle by the triple key.
    assert head.count("HashAggregate") == 2
    assert plan.count("hashpartitioning(") == 1


def test_ranking_needs_no_shuffle_of_its_own(spark, folder, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # join as tables too large to broadcast do
    try:
        plan = _plan(model.top_next_words(spark, folder), capsys).split("\n\n")[0]
    finally:
        spark.conf.set(threshold, before)
    # The rows come from the join on the context, dealt as the window needs them.
    above_the_join = plan[:plan.index("Join")]
    assert "Window" in above_the_join and "Exchange" not in above_the_join


def test_first_word_lookup_reads_one_folder(spark, tmp_path, capsys):
    from wordcast.plans import publish
    # Made-up model rows.
    rows = spark.createDataFrame([("a", "b", "c", 0.5, 1), ("x", "y", "z", 0.25, 1)],
                                 "w1 string, w2 string, w3 string, prob double, rank int")
    root = str(tmp_path / "published")
    publish.publish_model_by_first_word(spark, rows, root)
    lookup = publish.lookup_first_word(spark, root, "x")
    plan = _plan(lookup, capsys)
    assert re.search(r"PartitionFilters: \[isnotnull\(w1_folder#\d+\), "
                     r"\(w1_folder#\d+ = [0-9a-f]{64}\)\]", plan)
    assert [r.w3 for r in lookup.collect()] == ["z"]
