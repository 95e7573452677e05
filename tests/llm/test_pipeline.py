"""All stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string, lang string"


def text_of(rng, count=120):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
                    for _ in range(count))


def write_tables(spark, folder, documents, benchmark):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    given = "item_id long, text string"
    spark.createDataFrame(benchmark, given).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    clean = {i: text_of(rng) for i in range(40)}
    item = text_of(rng, 30)
    rows = [(i, text, "a" if i % 2 else "b", "en") for i, text in clean.items()]
    rows += [(100, clean[3], "a", "en"), (101, clean[3], "b", None),  # Copies.
             (102, f"{text_of(rng, 60)} {item} {text_of(rng, 60)}", "a", "en"),  # A benchmark item.
             (103, "same words here again " * 50, "b", "en"), (104, "too short", "a", "en"),
             (105, None, None, None), (106, "", "b", "en")]
    write_tables(spark, str(tmp_path), rows, [(1, item)])
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [part.split()[0] for part in DOCUMENTS.split(", ")]
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept["quality rules"] == [*range(40), 100, 101, 102]
    assert kept["near duplicates"] == [*range(40), 102]
    assert kept["benchmark decontamination"] == [*range(40)]

    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in placed} <= set(range(40))
    assert all(r.text == clean[r.doc_id] for r in placed)
    # The first source weighs 5 and the second 2, so its documents are taken more often.
    sources = [r.source for r in placed]
    assert sources.count("a") > sources.count("b") > 0


def test_pipeline_of_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
