"""Token counts of texts and of all their prefixes.

Byte-pair encodings can be extended from the left: the tokens of a prefix are
those of some shorter prefix and one more token, and that token is the only
one which may follow the last token of the shorter prefix.  So a dynamic
program over the prefixes stores for each its last token and its number of
tokens.  With the counts of all prefixes at hand, "how many tokens have the
first n characters" and "how much of the text fits into n tokens" are
look-ups, without encoding anything again.

No token spans the start of a new word.  So the program runs once over each
distinct word, over many words at a time, and a text's counts are the running sum
of those of its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS_REMEMBERED = 400_000
LONGEST_REMEMBERED = 63  # The counts of its prefixes fit into a byte each.
WORDS_AT_ONCE = 20_000
TEXT_AT_ONCE = 1_000_000
PAIRS_REMEMBERED = 22  # a power of two
SPACE = "▁"
CHARACTER_BITS = 21
# What ends a prefix: a token's id, nothing that could join the next token, or not known yet.
NOTHING, UNKNOWN = -1, -2


class PrefixCounter:
    """Counts the tokens of every prefix as the sentencepiece library would.

    ``model_file`` is a BPE model with byte fallback that keeps white space
    and the text as they are (no normalisation).
    """

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        self.pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        ids = {piece: i for i, piece in enumerate(self.pieces)
               if not (self.library.is_control(i) or self.library.is_unknown(i)
                       or self.library.is_byte(i))}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in ids):
            raise ValueError(f"{model_file} has tokens that span words")
        self.longest = max(map(len, ids))
        self.line_feed = self.library.piece_to_id("<0x0A>")
        self.word = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        # The tokens as a tree of characters: a step leads from a node to a longer beginning.
        nodes = {start: i for i, start in enumerate(
            sorted({piece[:n] for piece in ids for n in range(len(piece) + 1)}))}
        self.token_at = np.array([ids.get(start, -1) for start in nodes])
        steps = sorted((nodes[start[:-1]] << CHARACTER_BITS | ord(start[-1]), node)
                       for start, node in nodes.items() if start)
        self.steps, self.targets = np.array(steps).T.copy()
        self.pairs = np.full(1 << PAIRS_REMEMBERED, -1, np.int64)
        self.allowed = np.zeros(1 << PAIRS_REMEMBERED, bool)
        self.counts: dict[str, bytes] = {}

    def _kept_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether the library keeps two tokens as they are when they stand side by side."""
        first, second = np.divmod(pairs, len(self.pieces))
        # A line feed joins no token, so one text holds a pair a line.
        lines = [self.pieces[a] + self.pieces[b] for a, b in zip(first.tolist(), second.tolist())]
        tokens = np.array(self.library.encode("\n" + "\n".join(lines).replace(SPACE, " ")))
        starts = np.flatnonzero(tokens == self.line_feed) + 1
        two = np.diff(np.append(starts, len(tokens) + 1)) == 3
        two[two] = (tokens[starts[two]] == first[two]) & (tokens[starts[two] + 1] == second[two])
        return two

    def _may_follow(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """``_kept_apart`` for pairs of tokens, most of them remembered."""
        pairs = before * len(self.pieces) + tokens
        places = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                  >> np.uint64(64 - PAIRS_REMEMBERED)).astype(np.int64)
        allowed = self.allowed[places]
        new = np.flatnonzero(self.pairs[places] != pairs)
        if len(new):
            distinct, first, where = np.unique(pairs[new], return_index=True, return_inverse=True)
            answers = self._kept_apart(distinct)
            allowed[new] = answers[where]
            # Of pairs that share a place, one is remembered.
            at, one = np.unique(places[new[first]], return_index=True)
            self.pairs[at], self.allowed[at] = distinct[one], answers[one]
        return allowed

    def _prefix_counts(self, words: list[str]) -> np.ndarray:
        """A row per word: token counts of its prefixes, from one character on.

        The words come longest first.  From each place on, every token that
        begins there is followed to its end; it counts if it may follow the
        token that ends at that place.
        """
        sizes = np.array([len(word) for word in words])
        chars = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.int64)
        width = chars.shape[1]
        last = np.full((width + 1, len(words)), UNKNOWN)
        counts = np.zeros((width + 1, len(words)), np.int64)
        last[0] = NOTHING
        for start in range(width + 1):
            rows = np.arange(np.searchsorted(-sizes, -start, "right"))
            # A character without a token of its own: one token per byte.
            bare = rows[last[start, rows] == UNKNOWN]
            if len(bare):
                char = chars[bare, start - 1]
                counts[start, bare] = (counts[start - 1, bare] + 1 + (char >= 0x80)
                                       + (char >= 0x800) + (char >= 0x10000))
                last[start, bare] = NOTHING
            nodes = np.zeros(len(rows), np.int64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                inside = sizes[rows] >= end
                rows, nodes = rows[inside], nodes[inside]
                steps = nodes << CHARACTER_BITS | chars[rows, end - 1]
                at = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
                found = self.steps[at] == steps
                rows, nodes = rows[found], self.targets[at[found]]
                if not len(rows):
                    break
                tokens = self.token_at[nodes]
                whole = tokens >= 0
                ends, tokens = rows[whole], tokens[whole]
                before = last[start, ends]
                fits = before == NOTHING
                fits[~fits] = self._may_follow(before[~fits], tokens[~fits])
                ends = ends[fits]
                last[end, ends] = tokens[fits]
                counts[end, ends] = counts[start, ends] + 1
        return counts[1:].T

    def _learn(self, words: set[str]) -> None:
        """Store the prefix counts of words; earlier ones are forgotten beyond a limit."""
        if len(self.counts) > WORDS_REMEMBERED:
            self.counts.clear()
        new = sorted((word for word in words
                      if word not in self.counts and len(word) <= LONGEST_REMEMBERED),
                     key=len, reverse=True)
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i:i + WORDS_AT_ONCE]
            rows = self._prefix_counts(some)
            data, width = rows.astype(np.uint8).tobytes(), rows.shape[1]
            self.counts.update((word, data[at:at + len(word)])
                               for word, at in zip(some, range(0, len(data), width)))

    def by_word(self, texts: Sequence[str]) -> Iterator[tuple[list[str], list[Sequence[int]]]]:
        """The words of each text, each with the space before it, and their prefix counts."""
        found = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []
                 for text in texts]
        self._learn(set().union(*found))
        for words in found:
            counts = list(map(self.counts.get, words))
            if None in counts:
                counts = [self._prefix_counts([word])[0] if known is None else known
                          for word, known in zip(words, counts)]
            yield words, counts

    def prefixes(self, text: str | None) -> np.ndarray:
        """Element i is the number of tokens of the first i characters."""
        if not text:
            return np.zeros(1, np.int64)
        [(_, counts)] = self.by_word([text])
        before = np.cumsum([0, *[int(inside[-1]) for inside in counts[:-1]]])
        inside = np.concatenate([np.array(list(inside), np.int64) + n
                                 for inside, n in zip(counts, before)])
        inside[0] = 0  # the space that the library puts before a text, alone
        return inside

    def count_and_fit(self, texts: Sequence[str | None], limit: int) -> Iterator[tuple[int, int]]:
        """Tokens of each text, and characters of its longest prefix with at most ``limit``."""
        for text, (words, counts) in zip(texts, self.by_word(texts)):
            total = sum([inside[-1] for inside in counts])
            if total <= limit:
                yield int(total), len(text or "")
                continue
            # Every word has a token, so the limit falls into the first word beyond it.
            upto = np.cumsum([inside[-1] for inside in counts], dtype=np.int64)
            at = int(np.searchsorted(upto, limit, "right"))
            left = limit - (int(upto[at - 1]) if at else 0)
            # Prefixes of a word may need fewer tokens than shorter ones.
            inside = max((n for n, count in enumerate(counts[at], 1) if count <= left), default=0)
            yield int(total), max(0, sum(map(len, words[:at])) + inside - 1)


def portions(texts: Sequence[str | None]) -> Iterator[list[str | None]]:
    """The texts in groups of a limited size; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > TEXT_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


_counters: dict[str, PrefixCounter] = {}


def _counter(model_file: str) -> PrefixCounter:
    """One counter per worker process, so that known words outlive a task."""
    if model_file not in _counters:
        _counters[model_file] = PrefixCounter(model_file)
    return _counters[model_file]


def token_figures(text: Column, model_file: str, limit: int) -> Column:
    """``n_tokens`` of the whole text and ``fitting_chars`` of it within the limit."""
    @F.pandas_udf("n_tokens long, fitting_chars long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([figures for some in portions(texts)
                                for figures in _counter(model_file).count_and_fit(some, limit)],
                               columns=["n_tokens", "fitting_chars"])
    return of_texts(text)


def prefix_counts(text: Column, model_file: str) -> Column:
    """An array whose element i (from 0) is the token count of the first i characters."""
    @F.pandas_udf("array<int>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_counter(model_file).prefixes(text).astype(np.int32)
                             for text in texts], dtype=object)
    return of_texts(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text, and how much of it fits into ``limit`` tokens.

    Null text counts as empty and has no tokens; an empty table gives an empty
    one.  A text is held as its list of words, so a task's memory follows its longest text.
    """
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_figures(F.col("text"), model_file, limit).alias("figures"))
    return counted.select("doc_id", "n_bytes", "figures.n_tokens",
                          (F.col("figures.n_tokens") > limit).alias("over_limit"),
                          "figures.fitting_chars")


def count_tokens_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table under piece_bpe_32k.model in $TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
