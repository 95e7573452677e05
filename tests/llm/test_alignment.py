"""Token alignment against whole texts encoded by both libraries."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import sentencepiece
from tokenizers import Tokenizer

from wordcast.llm import alignment


def plain_links(aligner, text):
    """Tokens of both sides of a whole text, its groups and its links by byte ranges."""
    a = aligner.first.encode(" " + text, add_special_tokens=False).ids
    b = aligner.second.encode(text)
    parts = [[side[i].as_py() for i in ids] for side, ids in
             ((aligner.first_bytes, a), (aligner.second_bytes, b))]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return [], [], [], []
    ranges = []
    for ids, pieces in zip((a, b), parts):
        at, side = 0, []
        for i, piece in zip(ids, pieces):
            side.append((at, at := at + len(piece), i))
        ranges.append(side)
    links = [(x, y) for s, e, x in ranges[0] for t, f, y in ranges[1] if s < f and t < e]
    common = sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]})
    groups, start = [], 0
    for end in common:
        groups.append("|".join(",".join(str(i) for s, e, i in side if start < e <= end)
                               for side in ranges))
        start = end
    return a, b, groups, links


def test_figures_equal_a_plain_alignment(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = alignment.Aligner(*files)
    assert isinstance(aligner.first, Tokenizer)
    assert isinstance(aligner.second, sentencepiece.SentencePieceProcessor)
    rng = random.Random(3)
    # Made-up texts of odd characters, white space and special strings.
    odd = ["a", "b's", " ", "  ", "\n", "\t", "\r", ";\r", "</s>", "<|endoftext|>", "é", "漢", "😀",
           "　", "\xa0", "\x1c", "the", "Ninety", "12", "{", "\x00", "<0x0A>"]
    texts = ["".join(rng.choices(odd, k=rng.randint(1, 25))) for _ in range(250)]
    texts += [None, "", " ", "\n\n", "a▁b", "under ▁", "x" * 3000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, text, i, "x") for i, text in enumerate(texts)],
                                 "doc_id long, text string, portion int, words string")
    plain = [plain_links(aligner, text or "") for text in texts]
    counts = collections.Counter(pair for *_, links in plain for pair in set(links))
    highest = collections.Counter()
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    found = {row.doc_id: tuple(row)[1:] for row in
             alignment.align_tokens(docs.repartition(3), *files).collect()}
    for i, (a, b, groups, links) in enumerate(plain):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert found[i] == (
            len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
            sum(counts[p] for p in links), digest), texts[i]
    assert alignment.align_tokens(docs.limit(0), *files).count() == 0
    assert alignment.align_tokens(docs.where("text is null"), *files).first().n_a == 0
