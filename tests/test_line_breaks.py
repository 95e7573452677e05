"""Words that hold line feeds, carriage returns and backslashes pass through every text table."""

from __future__ import annotations

import pytest

from golden import write_corpus
from wordcast.plans import build, jobs, model

# Made-up words; the backslashes look like the escapes of the text tables.
WORDS = ["a\nb", "c\rd", "\\n", "\\b\n", "plain"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pairs = [f"{a} {b}" for a in WORDS for b in WORDS]
    triples = [f"{pair} {c}" for pair in pairs for c in WORDS]
    return write_corpus(spark, str(tmp_path_factory.mktemp("breaks")), {
        n: [(gram, 2000, 3 + i % 7) for i, gram in enumerate(grams)]
        for n, grams in ((1, WORDS), (2, pairs), (3, triples))})


def keys(df):
    return sorted((r.w1, r.w2, r.w3, r.rank) for r in df.collect())


def test_every_route_gives_the_same_model(spark, folder):
    plain = keys(model.top_next_words(spark, folder))
    assert len(plain) == len(WORDS) ** 3
    assert keys(build.build_next_word_model(spark, folder)) == plain
    assert keys(jobs.rescore_from_stored_counts(spark, folder)) == plain


def test_counts_and_listings_have_a_row_per_line(spark, folder):
    assert {r.w for r in jobs.count_words_job(spark, folder).collect()} == {*WORDS, "*"}
    for listing in (jobs.sort_model_job, jobs.write_model_listing):
        lines = {r.line.rsplit(" ", 1)[0] for r in listing(spark, folder).collect()}
        assert lines == {f"{a} {b} {c}" for a in WORDS for b in WORDS for c in WORDS}
