"""Readers and writers of the stored formats: sequence files and text tables."""

from __future__ import annotations

import os

from golden import GRAM1, GRAM2, GRAM3, write_corpus
from wordcast.plans import jobs
from wordcast.plans.counting import word_counts
from wordcast.sources import text_tables
from wordcast.plans.build import build_model_from_delivered
from wordcast.plans.model import model_of_folder
from wordcast.sources.corpus import line_check, read_corpora
from wordcast.sources.sequencefile import (BLOCK_SIZE, import_corpora, read_sequencefile,
                                           record_blocks, unpack)


def test_sequencefile_keys_and_text_survive(spark, tmp_path):
    # Made-up corpus lines with tabs, a leading quote, Hebrew, an empty value;
    # keys above 2^32 are written as 64-bit LongWritable keys.
    rows = [(2 ** 40 + 1, "a b\t2000\t3\t1\t1"), (2 ** 40 + 2, '" שלום\t1999\t4\t2\t1'),
            (2 ** 40 + 3, ""), (2 ** 40 + 4, "x" * 900 + "\t2000\t1")]
    path = str(tmp_path / "long")
    spark.sparkContext.parallelize(rows, 2).saveAsSequenceFile(path)
    back = sorted(tuple(r) for r in read_sequencefile(spark, path).collect())
    assert back == sorted(rows)
    # Small keys are written as IntWritable; they read back as the same numbers.
    small = [(1, "a\t2000\t1"), (2, "b\t2000\t2")]
    spark.sparkContext.parallelize(small, 1).saveAsSequenceFile(str(tmp_path / "small"))
    assert sorted(tuple(r) for r in read_sequencefile(spark, str(tmp_path / "small")).collect()) \
        == small


def test_records_travel_in_blocks_of_limited_size():
    # Made-up records: many short ones, no text, and words longer than a block.
    records = [(i, f"w{i}\t2000\t1") for i in range(200_000)]
    records += [(-1, None), (2 ** 40, ""), (7, "x" * BLOCK_SIZE), (8, "שלום\n" * BLOCK_SIZE)]
    blocks = [[row for batch in unpack(block) for row in zip(*batch.to_pydict().values())]
              for block, in record_blocks(records)]
    assert [row for block in blocks for row in block] == records
    assert 4 < len(blocks) < 20
    assert all(sum(len(v or "") for _, v in block[:-1]) < BLOCK_SIZE for block in blocks)
    assert list(record_blocks([])) == []


def test_other_keys_and_values_are_read(spark, tmp_path):
    for i, (record, row) in enumerate([(("x", "a"), (0, "a")), ((1, 5), (1, "5")),
                                       ((None, "a"), (0, "a")), ((1, None), (1, None))]):
        path = str(tmp_path / str(i))
        spark.sparkContext.parallelize([record], 1).saveAsSequenceFile(path)
        assert [tuple(r) for r in read_sequencefile(spark, path).collect()] == [row]


def test_build_from_delivered_corpora(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path / "corpus"), {1: GRAM1, 2: GRAM2, 3: GRAM3})
    expected = sorted(model_of_folder(spark, folder).collect())
    for kind in ("text", "sequence"):
        paths = [str(tmp_path / kind / f"gram{n}") for n in (1, 2, 3)]
        for n, path in enumerate(paths, 1):
            lines = spark.read.parquet(f"{folder}/gram{n}_lines.parquet")
            if kind == "text":
                lines.repartition(2).select("value").write.text(path)
            else:
                lines.rdd.map(tuple).saveAsSequenceFile(path)
        built = build_model_from_delivered(spark, paths, str(tmp_path / f"{kind}-out"), kind)
        assert sorted(built.collect()) == expected and len(expected) == 6


def test_lines_are_counted_while_a_corpus_is_copied(spark, tmp_path):
    schema = "key long, value string"
    for kind in ("text", "sequence"):
        # Made-up lines, some of them unreadable; one corpus is empty.
        lines = {1: ["a\t2000\t1", "", "a\t2000", "a\t2000\tmany"], 2: ["a b\t2000\t2"] * 3,
                 3: [] if kind == "text" else ["a b c"]}
        paths = [str(tmp_path / kind / f"gram{n}") for n in lines]
        for n, path in zip(lines, paths):
            rows = spark.sparkContext.parallelize(list(enumerate(lines[n])), 2)
            if kind == "text":
                spark.createDataFrame(rows, schema).select("value").write.text(path)
            else:
                rows.saveAsSequenceFile(path)
        root = str(tmp_path / f"{kind}-copies")
        tables = import_corpora(spark, paths, kind, root)
        assert tables.line_counts == ((1, 4, 3), (2, 3, 0), (3, len(lines[3]), len(lines[3])))
        corpora = read_corpora(spark, tables)
        checked = line_check(corpora, tables.line_counts)
        assert checked.inputFiles() == []
        assert sorted(checked.collect()) == sorted(line_check(corpora).collect())
        # Copies made before are not counted again, so the check has to read them.
        again = import_corpora(spark, paths, kind, root)
        assert again.gram1 == tables.gram1 and again.line_counts == ()


def test_word_table_lines(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path / "corpus"), {1: GRAM1, 2: GRAM2, 3: GRAM3})
    out = str(tmp_path / "words")
    text_tables.write_unigram_table(word_counts(spark, folder), out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as f:
                lines += f.read().splitlines()
    assert sorted(lines) == sorted(["a\t10", "b\t8", "c\t6", "d\t2", "e\t2", "*\t28"])
    unigrams, total = text_tables.read_unigram_table(spark, out)
    assert spark.range(1).select(total).first()[0] == 28
    assert unigrams.count() == 5


def test_count_and_score_lines(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path / "corpus"), {1: GRAM1, 2: GRAM2, 3: GRAM3})
    pairs = {tuple(r) for r in jobs.count_pairs_job(spark, folder).collect()}
    assert ("a", "b", 7) in pairs and ("*", "a", 1) in pairs
    scores = {(r.w1, r.w2, r.w3): r.prob for r in
              jobs.scores_text_round_trip(spark, folder).collect()}
    assert scores[("a", "b", "c")] == 0.426289 and scores[("*", "a", "b")] == 0.850898
