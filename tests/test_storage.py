"""Versioned publishing, resumable builds, incremental updates and listings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from golden import EXPECTED_MODEL, golden_folder
from wordcast.operators import ranking
from wordcast.plans import incremental, jobs, model, publish
from wordcast.plans.resumable import build_model_resumable, stage_folders
from wordcast.session import checkpoint_root
from wordcast.sources import storage, text_tables
from wordcast.sources.corpus import CorpusTables, read_corpus_lines


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return golden_folder(spark, str(tmp_path_factory.mktemp("golden")))


def _model_rows(df):
    return sorted((r.w1, r.w2, r.w3, round(r.prob, 9), r.rank) for r in df.collect())


def test_publish_switches_versions_atomically(spark, tmp_path):
    root = str(tmp_path / "table")
    assert storage.latest_version(spark, root) is None
    first = storage.publish_version(spark, root, lambda f: spark.range(3).write.parquet(f))
    # A version whose write fails is never published.
    with pytest.raises(RuntimeError):
        storage.publish_version(spark, root, lambda f: (_ for _ in ()).throw(RuntimeError()))
    assert storage.latest_version(spark, root) == first
    second = storage.publish_version(spark, root, lambda f: spark.range(5).write.parquet(f))
    assert storage.latest_version(spark, root) == second
    assert spark.read.parquet(second).count() == 5


def test_model_by_first_word_reads_back_every_word(spark, tmp_path):
    # Made-up first words: a quote, punctuation, the placeholder and a long word.
    long_word = "ש" * 300
    rows = [('"', "a", "b", 0.5, 1), ("a/b", "c", "d", 0.25, 1), ("*", "a", "b", 0.1, 1),
            (long_word, "x", "y", 0.3, 1), ("12", "x", "y", 0.2, 1)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double, rank int")
    root = str(tmp_path / "published")
    publish.publish_model_by_first_word(spark, df, root)
    back = publish.read_published_model(spark, root).select("w1", "w2", "w3", "prob", "rank")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert [r.w1 for r in publish.lookup_first_word(spark, root, long_word).collect()] == [long_word]
    publish.publish_model_by_first_word(spark, df.limit(1), root)
    assert publish.read_published_model(spark, root).count() == 1


def test_many_first_words_are_listed_and_read_by_few_tasks(spark, tmp_path):
    # Made-up first words, one of them missing.
    rows = [(w, "a", "b", 0.5, 1) for w in [None, "", *map(str, range(40))]]
    df = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double, rank int")
    root, size = str(tmp_path / "published"), "spark.sql.files.maxPartitionBytes"
    folder = publish.publish_model_by_first_word(spark, df, root)
    groups = [name for name in storage.list_names(spark, folder) if "=" in name]
    assert len(groups) < len(rows) and all(name.startswith("w1_group=") for name in groups)
    assert sum(len(storage.list_names(spark, f"{folder}/{name}")) for name in groups) == len(rows)
    before = spark.conf.get(size)
    spark.conf.set(size, "4m")  # by itself, Spark would now plan a task for every file
    try:
        back = publish.read_published_model(spark, root).select(*df.columns)
        assert back.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set(size, before)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_a_model_published_without_groups_is_still_read(spark, tmp_path):
    # Made-up model rows.
    df = spark.createDataFrame([("x", "y", "z", 0.5, 1), ("a", "b", "c", 0.25, 1)],
                               "w1 string, w2 string, w3 string, prob double, rank int")
    root = str(tmp_path / "published")
    name = publish.first_word_folder(df.w1).alias("w1_folder")
    storage.publish_version(spark, root, lambda folder: df.select("*", name).write.partitionBy(
        "w1_folder").parquet(folder))
    assert [r.w3 for r in publish.lookup_first_word(spark, root, "x").collect()] == ["z"]
    assert publish.read_published_model(spark, root).count() == 2


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_stage", ["words", "triples", "model"])
def test_resumed_build_equals_uninterrupted_build(spark, golden, tmp_path, stop_stage):
    root = str(tmp_path / "build")
    tables = CorpusTables.in_folder(golden)

    def stop(stage, folder, computed):
        if stage == stop_stage:
            raise Stop()

    with pytest.raises(Stop):
        build_model_resumable(spark, tables, root, on_stage_done=stop)
    # A partial attempt left by a crash while writing the next stage.
    partial = os.path.join(root, "listing", "attempt-0-partial")
    os.makedirs(partial)
    with open(os.path.join(partial, "part-00000.txt"), "w") as f:
        f.write("garbage\n")
    computed = {}
    result = build_model_resumable(spark, tables, root,
                                   on_stage_done=lambda s, f, c: computed.__setitem__(s, c))
    assert _model_rows(result) == _model_rows(model.model_of_folder(spark, golden))
    assert computed[stop_stage] is False and computed["listing"] is True
    done = stage_folders(spark, root)
    assert all(done.values()) and "partial" not in done["listing"]


def test_incremental_updates_equal_full_rebuild(spark, tmp_path):
    folder = golden_folder(spark, str(tmp_path / "corpus"))
    tables = CorpusTables.in_folder(folder)
    lines = {n: read_corpus_lines(spark, tables.path(n)) for n in (1, 2, 3)}
    base = {n: df.where("key % 2 = 0") for n, df in lines.items()}
    batch = {n: df.where("key % 2 = 1") for n, df in lines.items()}
    counts_root, model_root = str(tmp_path / "counts"), str(tmp_path / "model")
    assert incremental.upsert_counts(spark, counts_root, base, "base")
    incremental.build_model_store(spark, counts_root, model_root)
    assert incremental.update_model(spark, counts_root, model_root, batch, "b1")
    assert not incremental.update_model(spark, counts_root, model_root, batch, "b1")
    assert not incremental.upsert_counts(spark, counts_root, batch, "b1")
    assert _model_rows(incremental.read_model(spark, model_root)) == \
        _model_rows(model.model_of_folder(spark, folder))
    assert len(EXPECTED_MODEL) == incremental.read_model(spark, model_root).count()


def test_single_file_listing(spark, golden, tmp_path):
    out = str(tmp_path / "listing")
    order = [F.col("w1"), F.col("w2"), F.col("rank")]
    text_tables.write_listing(model.model_of_folder(spark, golden), order, out,
                              single_file=True)
    parts = [n for n in os.listdir(out) if n.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    listed = [r.line for r in jobs.write_model_listing(spark, golden).orderBy("pos").collect()]
    assert lines == listed
    assert lines[:3] == ["* a b 0.850898\t", "a a a 0.407437\t", "a b c 0.426289\t"]


def test_single_file_listing_keeps_little_besides(spark, tmp_path):
    # Made-up model rows.
    rows = spark.range(100_000).selectExpr("concat('w', id % 100) w1", "concat('x', id % 7000) w2",
                                           "concat('y', id) w3", "id / 1e5 prob")
    root = checkpoint_root(spark)
    before = storage.size_in_bytes(spark, root)
    out = str(tmp_path / "listing")
    text_tables.write_listing(rows, ranking.probability_order(), out, single_file=True)
    assert storage.size_in_bytes(spark, root) - before < storage.size_in_bytes(spark, out)
    lines = [r.value for r in text_tables.read_lines(spark, out).collect()]
    expected = sorted(rows.collect(), key=lambda r: (r.w1, r.w2, -r.prob, r.w3))
    assert [line.split(" ")[:3] for line in lines] == [[r.w1, r.w2, r.w3] for r in expected]
