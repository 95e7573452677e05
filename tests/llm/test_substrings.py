"""Removal of repeated passages against a plain table of all passages."""

from __future__ import annotations

import random

import pytest

from wordcast.llm import substrings


def plain_rest(rows, size):
    """(id, words, removed, rest) by the smallest id of every passage."""
    split = [(LAST if i is None else i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - size + 1):
            key = tuple(words[at:at + size])
            first[key] = min(first.get(key, i), i)
    for (doc_id, _), (i, words) in zip(rows, split):
        drop = {at + j for at in range(len(words) - size + 1)
                if first[tuple(words[at:at + size])] < i for j in range(size)}
        rest = [w for at, w in enumerate(words) if at not in drop]
        yield doc_id, len(words), len(drop), b" ".join(rest).decode()


LAST = 2**63 - 1


def made_up_documents(size):
    """Random texts with shared passages at random places, some a word too short."""
    rng = random.Random(size)

    def words(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(n)]

    shared = [words(size + extra) for extra in (-1, 0, 1, 5, 40, 200)]
    rows = []
    for i in range(150):
        parts = [words(rng.randint(0, 70))]
        for _ in range(rng.randint(0, 3)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            parts += [passage, words(rng.randint(0, 30))]
        rows.append((rng.randint(0, 10**6) if i % 20 else None,
                     rng.choice([" ", "\n"]).join(w for part in parts for w in part)))
    rows += [(i, rows[3][1]) for i in (7, 8, 9)] + [rows[5], (rows[5][0], rows[6][1])]
    return rows + [(-1, None), (-2, ""), (-3, "same " * 300), (-4, "same " * 400)]


@pytest.mark.parametrize("most", [0, 500, 10**6])
def test_rest_equals_a_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(substrings, "MOST_WORDS", most)
    monkeypatch.setattr(substrings, "WORDS_AT_ONCE", 2000)
    for size in (50, 12):
        rows = made_up_documents(size)
        docs = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                     "doc_id long, text string, prefix string, first int")
        found = map(tuple, substrings.without_repeated_passages(docs.repartition(4), size).collect())
        assert sorted(found, key=repr) == sorted(plain_rest(rows, size), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.without_repeated_passages(docs).count() == 0
