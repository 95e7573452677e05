"""Invariants of the model: independent of partitioning and input order, one
score per triple, C0 equal to the sum of the word counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from wordcast.plans import counting
from wordcast.plans.model import build_count_tables, next_word_model
from wordcast.sources.corpus import CorpusTables, parse_lines, read_corpus_lines


def _model_rows(df):
    return sorted((r.w1, r.w2, r.w3, round(r.prob, 12), r.rank) for r in df.collect())


def test_model_does_not_depend_on_partitioning_or_order(spark):
    tables = CorpusTables.in_folder(data_dir("sf0.001"))
    lines = {n: read_corpus_lines(spark, tables.path(n)) for n in (1, 2, 3)}
    plain = next_word_model(build_count_tables(*[parse_lines(lines[n], n) for n in (1, 2, 3)]))
    shuffled = {n: lines[n].repartition(5, F.rand(seed=n)).orderBy(F.rand(seed=7 * n))
                for n in (1, 2, 3)}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = next_word_model(build_count_tables(
            *[parse_lines(shuffled[n], n) for n in (1, 2, 3)]))
        assert _model_rows(other) == _model_rows(plain)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_one_score_per_triple_and_total_is_sum_of_words(spark):
    folder = data_dir("sf0.001")
    model = next_word_model(build_count_tables(
        *[parse_lines(read_corpus_lines(spark, CorpusTables.in_folder(folder).path(n)), n)
          for n in (1, 2, 3)]))
    assert model.count() == model.select("w1", "w2", "w3").distinct().count()
    per_context = model.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"),
                                                F.max("rank").alias("top"),
                                                F.countDistinct("rank").alias("ranks"))
    assert per_context.where("n != top OR n != ranks").count() == 0
    words = counting.word_counts(spark, folder).agg(F.sum("cnt")).first()[0]
    assert counting.corpus_total(spark, folder).first().c0 == words
