"""Labelling of pages, mixing and placement against plain versions that try or sort everything."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest
import xxhash

from wordcast.llm import dom, html_text, mixing, placement


def reading_score(nodes, odds, labels):
    """The total of a reading of a page, or None if it contradicts itself."""
    total = 0.0
    for node, odd, label in list(zip(nodes, odds, labels))[1:]:
        above = labels[node.parent]
        if (above == "clutter" and label != "clutter") or (above == "main" and label == "frame") or (
                label == "frame" and not node.children):
            return None
        total += {"main": odd, "clutter": -odd, "frame": 0.0}[label]
        if above == "main" and label == "clutter" and not node.groups:
            total -= html_text.CUT_COST
    return total


def test_main_nodes_are_the_best_of_all_readings():
    rng = random.Random(21)
    for _ in range(60):
        nodes = [dom.Node("body", 0, 0)]
        for i in range(1, rng.randint(2, 7)):
            parent = rng.randrange(i)
            nodes[parent].children += 1
            nodes.append(dom.Node("div", parent, nodes[parent].depth + 1, rng.choice([(), (1,)])))
        odds = np.array([rng.uniform(-4, 4) for _ in nodes])
        chosen = html_text.main_nodes(nodes, odds)
        best = {}
        for rest in itertools.product(("main", "clutter", "frame"), repeat=len(nodes) - 1):
            labels = ("frame", *rest)
            score = reading_score(nodes, odds, labels)
            if score is not None:
                main = tuple(label == "main" for label in labels)
                best[main] = max(score, best.get(main, score))
        assert best[tuple(chosen)] == pytest.approx(max(best.values()))


def plain_targets(sizes, weights, share, most):
    """Share by weight; whoever is above the cap stays there and the others share again."""
    capped = {}
    while True:
        left = share * sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in sizes if s not in capped]
        total = sum(weights[s] for s in open_)
        targets = {s: left * weights[s] / total for s in open_}
        above = {s: most * sizes[s] for s in open_ if targets[s] > most * sizes[s]}
        if not above:
            return targets | capped
        capped |= above


def test_mix_equals_a_plain_sort_of_each_source(spark):
    rng = random.Random(22)
    sources = [None, "a", "b", "c", "d"]
    rows = [(i, "word " * rng.randint(0, 40), sources[min(4, int(rng.expovariate(0.7)))])
            for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    facts, _ = mixing.mix_plan(docs)
    by_source = collections.defaultdict(list)
    for row in facts.collect():
        by_source[row.source].append((row.key, row.size, row.doc_id))
    sizes = {s: sum(size for _, size, _ in found) for s, found in by_source.items()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = plain_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    taken = {row.doc_id: row for row in mixing.mix_sources(docs).collect()}
    for source, found in by_source.items():
        epochs, rest = divmod(targets[source], sizes[source])
        before = 0
        for _, size, doc_id in sorted(found):
            assert taken[doc_id].target == pytest.approx(targets[source])
            # At twice a source's size the last epoch may count as whole or as the rest.
            if size and abs(targets[source] - 2 * sizes[source]) > 1e-6:
                assert taken[doc_id].copies == epochs + (before + size / 2 <= rest)
            elif size:
                assert taken[doc_id].copies == 2
            before += size


def test_shards_claim_slots_in_the_order_of_their_lists():
    names, slots = placement.shard_names(7), 101
    lists = [[(xxhash.xxh64_intdigest(name, 1) + i * (xxhash.xxh64_intdigest(name, 2)
                                                     % (slots - 1) + 1)) % slots
              for i in range(slots)] for name in names]
    assert all(sorted(wanted) == list(range(slots)) for wanted in lists)
    owner = {}
    for turn in range(slots):
        shard = turn % len(names)
        owner[next(slot for slot in lists[shard] if slot not in owner)] = shard
    assert placement.lookup_table(names, slots).tolist() == [owner[i] for i in range(slots)]
