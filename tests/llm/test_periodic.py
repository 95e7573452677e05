"""Periodic runs against a plain search of all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from wordcast.llm import periodic


def plain_runs(words):
    """Every maximal stretch for every period, kept if no smaller period fits it."""
    found, n = [], len(words)
    for q in range(1, n):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            stretch = words[i:j + q]
            if len(stretch) >= max(6, 4 * q) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, len(stretch), q))
            i = max(j, i) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    rng = random.Random(1)
    texts = [[rng.choice("ab") for _ in range(rng.randint(0, 60))] for _ in range(150)]
    for _ in range(60):
        part = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))]
        times = rng.randint(2, 7)
        tail = part[:rng.randint(0, len(part))]
        texts.append([rng.choice("abcd") for _ in range(9)] + part * times + tail + ["a", "b"])
    return texts


def test_runs_equal_a_plain_search():
    for words in made_up_texts():
        assert periodic.runs_of(np.array([ord(w) for w in words])) == plain_runs(words)


def test_a_long_text_of_one_word_is_one_run():
    assert periodic.runs_of(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_documents_lose_repetitions(spark):
    texts = [" \n".join(words) for words in made_up_texts()] + [None, "", "    x"]
    rows = [(i, text, "kept out", 1) for i, text in enumerate(texts)] + [(0, texts[0], "again", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found int")
    found = periodic.summarised_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = [w for w in (texts[row.doc_id] or "").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words)
        drop = {i for start, length, q in runs for i in range(start + q, start + length)}
        rest = " ".join(w for i, w in enumerate(words) if i not in drop)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert (row.n_runs, row.n_words) == (len(runs), len(words))
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
