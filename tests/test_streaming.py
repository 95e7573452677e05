"""Streaming counts and answers survive restarts without losing or repeating input."""

from __future__ import annotations

import os

from golden import line
from wordcast.plans.model import build_count_tables, next_word_model
from wordcast.sources.corpus import parse_lines
from wordcast.streaming import counting, serving
from wordcast.streaming.tables import write_sums


def _drop_file(spark, folder, name, rows):
    data = [(k, v) for k, v in rows]
    (spark.createDataFrame(data, "key long, value string").coalesce(1)
     .write.parquet(os.path.join(folder, name)))


def test_word_counts_resume_after_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up lines in three files; the third arrives after a restart and
    # repeats a line of the first, which must count twice.
    _drop_file(spark, landing, "f1", [(1, line("a", 2000, 5)), (2, line("a b", 2000, 1)),
                                      (3, None)])
    _drop_file(spark, landing, "f2", [(4, line("b", 2001, 2)), (5, line("* c", 1999, 3))])
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    counting.start_word_counts(spark, landing + "/*", table, ckpt,
                               max_files_per_trigger=1).awaitTermination()
    first = {r.w: r.cnt for r in counting.read_word_counts(spark, table).collect()}
    assert first == {"a": 6, "b": 3, "c": 3, "*": 12}
    _drop_file(spark, landing, "f3", [(6, line("a", 2000, 5)), (7, "bad\tline\tn/a")])
    counting.start_word_counts(spark, landing + "/*", table, ckpt).awaitTermination()
    # A restart with nothing new must not count anything again.
    counting.start_word_counts(spark, landing + "/*", table, ckpt).awaitTermination()
    final = {r.w: r.cnt for r in counting.read_word_counts(spark, table).collect()}
    assert final == {"a": 11, "b": 3, "c": 3, "*": 17}


def test_replayed_batch_is_stored_once(spark, tmp_path):
    batch = spark.createDataFrame([("a", 1)], "w string, cnt long")
    root = str(tmp_path / "changes")
    assert write_sums(batch, 0, root, ["w"], "cnt")
    assert not write_sums(batch, 0, root, ["w"], "cnt")


def test_trigram_counts_include_late_lines(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _drop_file(spark, landing, "f1", [(1, line("a b c", 2005, 2)), (2, line("a b c d", 2006, 1))])
    _drop_file(spark, landing, "f2", [(3, line("a b c", 1901, 4)), (4, line("a b", 2000, 9))])
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    counting.start_trigram_counts(spark, landing + "/*", table, ckpt,
                                  max_files_per_trigger=1).awaitTermination()
    rows = [tuple(r) for r in counting.read_trigram_counts(spark, table).collect()]
    assert rows == [("a", "b", "c", 7)]


def test_model_refresh_publishes_complete_models(spark, tmp_path):
    landings = {n: str(tmp_path / f"g{n}") for n in (1, 2, 3)}
    rows = {1: [(1, line("a", 2000, 10)), (2, line("b", 2000, 8)), (3, line("c", 2000, 6))],
            2: [(1, line("a b", 2000, 7)), (2, line("b c", 2000, 4))],
            3: [(1, line("a b c", 2000, 3))]}
    for n in (1, 2, 3):
        _drop_file(spark, landings[n], "f1", rows[n])
    sources = {n: landings[n] + "/*" for n in (1, 2, 3)}
    root = str(tmp_path / "serve")
    serving.start_model_refresh(spark, sources, root + "/counts", root + "/model",
                                root + "/ckpt").awaitTermination()
    model = serving.read_published(spark, root + "/model").collect()
    assert [(r.w1, r.w2, r.w3, r.rank) for r in model] == [("a", "b", "c", 1)]
    recs = {n: parse_lines(spark.read.parquet(landings[n] + "/*"), n) for n in (1, 2, 3)}
    batch_model = next_word_model(build_count_tables(recs[1], recs[2], recs[3])).collect()
    assert abs(batch_model[0].prob - model[0].prob) < 1e-12


def test_request_answers_exactly_once(spark, tmp_path):
    landing = str(tmp_path / "requests")
    schema = "request_id long, phrase string, requested_at timestamp"
    # Made-up requests: one answerable, one unseen, one of three words.
    spark.createDataFrame([(1, "a b", None), (2, "x y", None), (3, "a b c", None)], schema) \
        .coalesce(1).write.parquet(landing + "/f1")
    top = spark.createDataFrame([("a", "b", 1, "c", 0.5), ("a", "b", 2, "d", 0.25)],
                                "w1 string, w2 string, rank int, w3 string, prob double")
    out, ckpt = str(tmp_path / "answers"), str(tmp_path / "ckpt")
    serving.start_request_answers(spark, landing + "/*", top, out, ckpt).awaitTermination()
    spark.createDataFrame([(4, " a\tb\n", None)], schema).coalesce(1).write.parquet(landing + "/f2")
    serving.start_request_answers(spark, landing + "/*", top, out, ckpt).awaitTermination()
    serving.start_request_answers(spark, landing + "/*", top, out, ckpt).awaitTermination()
    got = sorted((r.request_id, r.rank) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1), (1, 2), (4, 1), (4, 2)]


def test_compacted_table_reads_like_the_change_log(spark, tmp_path):
    from wordcast import schemas
    from wordcast.streaming.tables import sums_sink, read_sums
    root = str(tmp_path / "table")
    sink = sums_sink(root, ["w"], "cnt", schemas.UNIGRAMS, compact_every=2)
    # Made-up counts of five micro-batches.
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 1)], [("b", 5), ("c", 2)], [("d", 7)]]
    for batch_id, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, "w string, cnt long"), batch_id)
    # A replay of a compacted batch stores nothing again.
    sink(spark.createDataFrame([("a", 3)], "w string, cnt long"), 1)
    got = {r.w: r.cnt for r in read_sums(spark, root, ["w"], "cnt", schemas.UNIGRAMS).collect()}
    assert got == {"a": 4, "b": 7, "c": 3, "d": 7}
    assert os.path.isdir(os.path.join(root, "snapshots"))


def test_total_is_zero_without_words(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _drop_file(spark, landing, "f1", [(1, "no count")])  # a made-up unreadable line
    table = str(tmp_path / "table")
    counting.start_word_counts(spark, landing + "/*", table, str(tmp_path / "ckpt")).awaitTermination()
    assert [tuple(r) for r in counting.read_word_counts(spark, table).collect()] == [("*", 0)]
