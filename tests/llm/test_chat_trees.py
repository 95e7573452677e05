"""Conversation trees against plain prefixes; empty tables of the page and text operators."""

from __future__ import annotations

import collections
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from wordcast.llm import chat, html_text, toxicity, warc

TURNS = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_trees_hold_shared_turns_once_and_point_at_all_earlier_ones(spark, ranks):
    # Made-up turns: many conversations begin alike, some are equal, one is very long.
    rng = random.Random(12)
    talks = {c: [(("user", "assistant")[t % 2], rng.choice(["yes", "no"]))
                 for t in range(rng.randint(1, 6))] for c in range(40)}
    talks[40] = list(talks[0])
    talks[41] = talks[3] + [("user", f"turn {t % 7}") for t in range(1500)]
    rows = [(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    formatted, ends = chat.format_conversations(spark.createDataFrame(rows, TURNS), ranks)

    encode = chat.encoding(ranks).encode_ordinary

    def tokens_of(turn):
        return encode(f"[INST]{turn[0]}\n[/INST]") + encode(turn[1]) + encode("\n</s>")

    nodes, sequences = {}, collections.defaultdict(list)
    for node in sorted(formatted.collect(), key=lambda n: n.start):
        tree = bytes(node.tree)
        assert node.start == len(sequences[tree])
        sequences[tree] += node.tokens
        nodes[tree, node.start] = node
    shared = {tuple(turns[:n]) for turns in talks.values() for n in range(1, len(turns) + 1)}
    assert sum(map(len, sequences.values())) == sum(len(tokens_of(turns[-1])) for turns in shared)

    ended = ends.collect()
    assert sorted(end.conv_id for end in ended) == sorted(talks)
    for end in ended:
        tree = bytes(end.tree)
        last = nodes[tree, end.start]
        seen = [token for span in last.ancestors
                for token in sequences[tree][span["from"]:span["until"]]]
        assert len(seen) == last.position
        assert seen + last.tokens == list(itertools.chain(*map(tokens_of, talks[end.conv_id])))


def test_repeated_and_missing_turns_have_a_place(spark, ranks):
    # Made-up turns.
    rows = [(1, 0, "user", "again"), (1, 0, "user", "again"), (1, None, None, None),
            (None, 0, "user", "")]
    table = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r.n_turns for r in chat.format_and_read(table, ranks).collect()}
    assert found == {1: 3, None: 1}
    assert chat.format_and_read(table.limit(0), ranks).count() == 0


def test_page_and_text_operators_take_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_pages(pages, str(tmp_path / "archive"))
    assert warc.read_pages(spark, str(tmp_path / "archive")).count() == 0
    trees = html_text.train(spark, pages=20)
    assert pages.select(html_text.extracted(F.col("html"), trees, spark)).count() == 0
    classifier = toxicity.train(spark.createDataFrame([], "text string, label int"))
    texts = spark.createDataFrame([(None,), ("",), ("a " * 200_000,)], "text string")
    scored = texts.select(toxicity.scores(F.col("text"), classifier, spark).alias("score"))
    assert all(0 <= row.score <= 1 for row in scored.collect())
    assert scored.limit(0).count() == 0
