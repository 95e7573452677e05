"""The counting, scoring and ranking rules on a small hand-made corpus."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from golden import (C0, EXPECTED_MODEL, GRAM1, GRAM2, GRAM3, WORD_COUNTS, golden_folder, line,
                    write_corpus)
from wordcast.operators import scoring
from wordcast.plans import counting, evidence, jobs, model
from wordcast.plans.build import write_model_build
from wordcast.plans.model import corpus_count_tables
from wordcast.plans.resumable import stage_folders
from wordcast.sources import storage
from wordcast.sources.corpus import CorpusTables


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return golden_folder(spark, str(tmp_path_factory.mktemp("golden")))


def test_word_counts_and_total(spark, golden):
    counts = {r.w: r.cnt for r in counting.word_counts(spark, golden).collect()}
    assert counts == WORD_COUNTS
    assert counting.corpus_total(spark, golden).first().c0 == C0


def test_pair_and_triple_counts(spark, golden):
    pairs = {(r.w1, r.w2): r.cnt for r in counting.bigram_counts(spark, golden).collect()}
    assert len(pairs) == 9 and pairs[("a", "b")] == 7 and pairs[("b", "c")] == 4
    triples = {(r.w1, r.w2, r.w3): r.cnt for r in counting.trigram_counts(spark, golden).collect()}
    assert len(triples) == 10 and triples[("a", "b", "c")] == 3


def test_model_scores_and_ranks(spark, golden):
    rows = model.model_of_folder(spark, golden).collect()
    got = {(r.w1, r.w2, r.w3): (round(r.prob, 6), r.rank) for r in rows}
    assert got == {k: (v[5], v[6]) for k, v in EXPECTED_MODEL.items()}


def test_evidence_counts(spark, golden):
    rows = evidence.trigram_evidence(spark, golden).collect()
    got = {(r.w1, r.w2, r.w3): (r.n3, r.c2, r.n2, r.c1, r.n1, r.c0) for r in rows}
    assert got == {k: (*v[:5], C0) for k, v in EXPECTED_MODEL.items()}


def test_scores_do_not_sum_to_one(spark, golden):
    total = sum(r.prob for r in model.model_of_folder(spark, golden).collect()
                if (r.w1, r.w2) == ("a", "b"))
    assert abs(total - 0.852202) < 1e-5


def test_staged_route_equals_direct_route(spark, golden):
    counts = corpus_count_tables(spark, CorpusTables.in_folder(golden))
    pair_rows = scoring.join_pair_counts(counts.trigrams, counts.bigrams)
    assert pair_rows.count() == 18
    staged = scoring.staged_evidence(counts.trigrams, pair_rows, counts.unigrams, counts.c0())
    direct = scoring.trigram_evidence(counts.trigrams, counts.bigrams, counts.unigrams,
                                      counts.c0())
    assert sorted(staged.collect()) == sorted(direct.collect())


def test_text_listing_orders(spark, golden):
    by_prob = [r.w3 for r in model.model_by_probability(spark, golden).orderBy("pos").collect()
               if (r.w1, r.w2) == ("a", "b")]
    assert by_prob == ["c", "a", "d", "e"]
    lines = [r.line for r in model.model_by_text_order(spark, golden).orderBy("pos").collect()]
    assert lines == sorted(lines, key=lambda s: s.encode("utf-8"))
    assert "a b a 0.168233" in lines


def test_rescore_from_stored_files_equals_build(spark, golden):
    built = sorted(model.model_of_folder(spark, golden).collect())
    rescored = sorted(jobs.rescore_from_stored_counts(spark, golden).collect())
    assert [(r.w1, r.w2, r.w3, r.rank) for r in built] == \
        [(r.w1, r.w2, r.w3, r.rank) for r in rescored]
    for a, b in zip(built, rescored):
        assert abs(a.prob - b.prob) < 1e-12


def test_sort_job_writes_one_file_with_trailing_tabs(spark, golden):
    rows = jobs.sort_model_job(spark, golden).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 7))
    assert rows[0].line == "* a b 0.850898\t"
    assert all(r.line.endswith("\t") for r in rows)


def test_bad_lines_are_quarantined_with_reasons(spark, tmp_path):
    # Made-up damaged lines, one per kind of damage.
    bad = {1: [None, "", "a\t2000", "a\t2000\tn/a", "a\t2000\t12x", "a\t2000\t12.0",
               "a\t2000\t-", "a\t2000\t"],
           2: ["a b\tunknown\t4"], 3: []}
    folder = write_corpus(spark, str(tmp_path), {1: [("a", 2000, 1)], 2: [], 3: []}, bad)
    reasons = sorted((r.reason, r.value) for r in
                     counting.quarantine_bad_lines(spark, folder).collect())
    assert [r for r, _ in reasons] == ["count"] * 5 + ["fields"] * 2 + ["null"]
    parsed = counting.parse_ngram_lines(spark, folder).where("n = 2").collect()
    assert [(p.ngram, p.year, p.match_count) for p in parsed] == [("a b", None, 4)]
    check = {r.n: (r.lines, r.bad, r.passed) for r in
             counting.strict_parse_check(spark, folder).collect()}
    assert check[1] == (9, 8, False) and check[2] == (1, 0, True)


def test_strict_build_fails_naming_a_bad_key(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path), {1: [("a", 2000, 1)], 2: [("a b", 2000, 1)],
                                                 3: [("a b c", 2000, 1)]},
                          {3: ["a b c\t2000\tn/a"]})
    with pytest.raises(PySparkException, match="bad corpus line: key 3001"):
        model.model_of_folder(spark, folder, strict=True).collect()


def test_spaces_case_quotes_and_hebrew(spark, tmp_path):
    # Made-up words: stray spaces, case variants, a leading quote, Hebrew.
    rows = {1: [("A", 2000, 1), ("a", 2000, 2), ('"', 2000, 3), ("שלום", 2000, 4)],
            2: [("  a   b ", 2000, 5), ('" a', 2000, 4), ("שלום עולם", 2000, 3)],
            3: []}
    folder = write_corpus(spark, str(tmp_path), rows)
    words = {r.w: r.cnt for r in counting.word_counts(spark, folder).collect()}
    assert words == {"A": 1, "a": 2, '"': 3, "שלום": 4}
    pairs = {(r.w1, r.w2): r.cnt for r in jobs.count_pairs_job(spark, folder).collect()}
    assert pairs == {("a", "b"): 5, ('"', "a"): 4, ("שלום", "עולם"): 3}


def test_counts_beyond_32_bits_survive_text_round_trip(spark, tmp_path):
    rows = {1: [("a", 2000, 2_000_000_000), ("a", 2001, 2_000_000_000)],
            2: [("a b", 2000, 2_000_000_000), ("a b", 2001, 2_000_000_000)],
            3: [("a b c", 2000, 2_000_000_000), ("a b c", 2001, 2_000_000_000)]}
    folder = write_corpus(spark, str(tmp_path), rows)
    words = {r.w: r.cnt for r in jobs.count_words_job(spark, folder).collect()}
    assert words == {"a": 4_000_000_000, "*": 4_000_000_000}
    counts = jobs.count_text_round_trip(spark, folder).collect()
    assert sorted(r.cnt for r in counts) == [4_000_000_000, 4_000_000_000]


def test_empty_corpora_give_an_empty_model(spark, tmp_path):
    folder = write_corpus(spark, str(tmp_path), {1: [], 2: [], 3: []})
    result = model.model_of_folder(spark, folder)
    assert result.columns == ["w1", "w2", "w3", "prob", "rank"]
    assert result.count() == 0
    assert counting.corpus_total(spark, folder).first().c0 == 0


def test_zero_denominator_gives_no_score(spark):
    # Made-up evidence rows, one zero denominator per term.
    ev = spark.createDataFrame([("a", "b", "c", 1, 0, 1, 1, 1, 5), ("a", "b", "d", 1, 1, 1, 0, 1, 5),
                                ("a", "b", "e", 1, 1, 1, 1, 1, 0), ("a", "b", "f", 1, 1, 1, 1, 1, 5)],
                               "w1 string, w2 string, w3 string, n3 long, c2 long, n2 long, "
                               "c1 long, n1 long, c0 long")
    assert [r.w3 for r in scoring.score_trigrams(ev).collect()] == ["f"]


def test_six_decimal_text_rounds_half_up(spark):
    df = spark.createDataFrame([(0.0000004,), (0.0078125,)], "prob double")
    texts = [r.t for r in df.select(F.format_string("%.6f", F.round("prob", 6)).alias("t"))
             .collect()]
    from wordcast.functions.scoring import score_text
    assert [r[0] for r in df.select(score_text(F.col("prob"))).collect()] == texts
    assert texts == ["0.000000", "0.007813"]


def test_pair_lines_matching_neither_end_are_dropped(spark, tmp_path):
    path = os.path.join(str(tmp_path), "pairs")
    # Made-up stored lines: a prefix, a suffix, and one matching neither end.
    lines = ["a b c\ta b 4", "a b c\tb c 3", "a b c\tx y 5", "x x x\tx x 2"]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    from wordcast.sources.text_tables import read_pair_counts
    got = sorted((r.w1, r.w2, r.w3, r.role, r.pair_cnt)
                 for r in read_pair_counts(spark, path).collect())
    assert got == [("a", "b", "c", "prefix", 4), ("a", "b", "c", "suffix", 3),
                   ("x", "x", "x", "prefix", 2), ("x", "x", "x", "suffix", 2)]


def test_star_lines_and_short_records(spark, golden):
    tokens = counting.unigram_tokens(spark, golden).collect()
    assert "*" not in {t.w for t in tokens}
    assert sum(1 for t in tokens if t.w == "c") == 2
    prefixes = counting.trigram_prefixes(spark, golden).collect()
    assert len(prefixes) == 11 and all(p.w3 for p in prefixes)


def test_line_helper_format():
    assert line("a b", 2000, 4) == "a b\t2000\t4\t1\t1"



def test_whole_build_writes_counts_listing_and_line_report(spark, tmp_path):
    # One made-up unreadable line in the 3-gram corpus.
    folder = write_corpus(spark, str(tmp_path / "corpus"), {1: GRAM1, 2: GRAM2, 3: GRAM3},
                          {3: ["a b c\t2000\tn/a"]})
    root = str(tmp_path / "build")
    result = write_model_build(spark, CorpusTables.in_folder(folder), root)
    assert {(r.w1, r.w2, r.w3): r.rank for r in result.collect()} == \
        {k: v[6] for k, v in EXPECTED_MODEL.items()}
    done = stage_folders(spark, root)
    assert spark.read.parquet(done["words"]).count() == len(WORD_COUNTS)
    assert len([n for n in os.listdir(done["listing"]) if n.startswith("part-")]) == 1
    report = spark.read.parquet(storage.complete_attempt(spark, os.path.join(root, "line_check")))
    assert {r.n: r.bad for r in report.collect()} == {1: 0, 2: 0, 3: 1}


def test_strict_whole_build_leaves_no_model(spark, tmp_path):
    # One made-up unreadable line in the 2-gram corpus.
    folder = write_corpus(spark, str(tmp_path / "corpus"), {1: GRAM1, 2: GRAM2, 3: GRAM3},
                          {2: ["a b\t2000"]})
    root = str(tmp_path / "build")
    with pytest.raises(PySparkException, match="bad corpus line: key 2012"):
        write_model_build(spark, CorpusTables.in_folder(folder), root, strict=True)
    done = stage_folders(spark, root)
    assert done["model"] is None and done["listing"] is None and done["pairs"] is None


def test_records_from_text_single_pass_equals_per_length(spark):
    from wordcast.operators.records import (document_weight, records_from_text,
                                            records_from_text_all)
    # Made-up documents: line breaks and tabs, a short one, an empty and a null one.
    docs = spark.createDataFrame(
        [(1, "a b\nc\td  e"), (2, "x"), (3, ""), (4, None), (5, '" שלום, עולם')],
        "doc_id long, text string")
    one_pass = sorted(map(tuple, records_from_text_all(docs, (1, 2, 3), document_weight())
                          .collect()))
    per_n = sorted(tuple(r) for n in (1, 2, 3)
                   for r in records_from_text(docs, n, document_weight()).collect())
    assert one_pass == per_n
    trigrams = [r[3] for r in one_pass if r[1] == 3]
    assert sorted(trigrams) == ['" שלום, עולם', "a b c", "b c d", "c d e"]
    assert {r[5] for r in one_pass if r[0] == 1} == {2}
