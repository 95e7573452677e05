"""Remove passages that earlier documents hold already, word for word.

Every passage of 50 words is the beginning of a suffix of its document.  In the
tree of all suffixes, two equal passages lead to the same node, 50 words deep.
The tree is never built whole: suffixes are split by a prefix of variable length,
which ends with the smallest sequence of eight words (by hash) in the first 50.
Suffixes that share their first 50 words share this prefix, so each group is a
subtree of its own, small enough for memory.  Neighbouring suffixes mostly end
their prefix at the same place and travel as one piece of text.

* Prefixes that only one text has are left out before any text is moved.
* Of exact copies only the first document takes part; the others go whole.
* Where very many documents share a prefix, it is lengthened to all 50 words.
  Such a subtree is a single node, for which Spark keeps the first document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.sequences import lengthened
from wordcast.llm.tables import ROW_KEY, stored, with_row_key

GRAM = 8
MOST_WORDS = 2_000_000  # of the pieces of one prefix, which are compared in one task's memory
WORDS_AT_ONCE = 500_000
HASHES_REMEMBERED = 1_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
LAST = 2**63 - 1
DOCUMENT = ("doc_id", *ROW_KEY)
DOCUMENT_COLUMNS = "doc_id long, _row_a long, _row_b long"
SPANS = f"{DOCUMENT_COLUMNS}, start int, stop int"


class WordHashes(dict):
    """Hashes of words, remembered up to a limit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HASHES_REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def prefixes(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each passage of ``size`` words the smallest hash of GRAM words inside it."""
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams * MULTIPLIER + hashes[i:i + len(grams)]
    grams = (grams ^ (grams >> np.uint64(32))) * MULTIPLIER
    width, wanted = 1, size - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        grams, width = np.minimum(grams[:-step], grams[step:]), width + step
    return grams.view(np.int64)


def _pieces(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of passages with the same prefix, as (document, prefix, start, stop)."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows, found, starts, stops = [], [], [], []
            for row, text in enumerate(batch["text"]):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                if len(words) < size:
                    continue
                keys = prefixes(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)),
                                size)
                changes = np.flatnonzero(np.diff(keys)) + 1
                starts += [np.concatenate([[0], changes])]
                stops += [np.append(changes, len(keys)) + size - 1]
                found.append(keys[starts[-1]])
                rows.append(np.full(len(changes) + 1, row))
            if rows:
                documents = batch.select(list(DOCUMENT)).take(pa.array(np.concatenate(rows)))
                yield pa.record_batch(
                    [*documents.columns, pa.array(np.concatenate(found)),
                     *[pa.array(np.concatenate(x), pa.int32()) for x in (starts, stops)]],
                    names=[*DOCUMENT, "prefix", "start", "stop"])
    return of_batches


def _repeats_in_group(rows: list[tuple], size: int) -> Iterator[tuple]:
    """Stretches of passages that a document with a smaller id has too, for whole groups.

    ``rows`` are (doc_id, hashes of its text, start, stop, text of the piece).
    Passages are told apart by doubling the depth at which their suffixes are
    compared, which yields the nodes of the subtrees at ``size`` words.
    """
    numbers: dict[bytes, int] = {}
    words = [numbers.setdefault(word, len(numbers)) for row in rows for word in row[-1].split()]
    lengths = np.array([row[4] - row[3] for row in rows])
    nodes = lengthened(np.array(words, np.int64), 1, size)
    piece = np.repeat(np.arange(len(rows)), lengths)
    inside = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.flatnonzero((nodes >= 0) & (inside + size <= lengths[piece])[:len(nodes)])
    ids = np.array([LAST if row[0] is None else row[0] for row in rows])[piece[whole]]
    order = np.lexsort((ids, nodes[whole]))
    first = np.flatnonzero(np.diff(nodes[whole][order], prepend=-1))
    least = np.repeat(ids[order][first], np.diff(first, append=len(order)))
    late = np.sort(whole[order[ids[order] > least]])
    for part in np.split(late, np.flatnonzero((np.diff(late) > 1) | np.diff(piece[late])) + 1):
        if len(part):
            row = rows[piece[part[0]]]
            start = row[3] + int(inside[part[0]])
            yield *row[:3], start, start + len(part) - 1 + size


def _repeats(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The repeats of rows that arrive sorted by prefix, some whole groups at a time."""
    def table(rows: list[tuple]) -> pa.RecordBatch:
        found = list(zip(*_repeats_in_group(rows, size))) or [[]] * 5
        types = [pa.int64()] * 3 + [pa.int32()] * 2
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(found, types)],
                               names=[*DOCUMENT, "start", "stop"])

    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, words, last = [], 0, None
        for batch in batches:
            for prefix, *row in zip(*[column.to_pylist() for column in batch.columns]):
                if prefix != last and words > WORDS_AT_ONCE:
                    yield table(rows)
                    rows, words = [], 0
                rows.append(tuple(row))
                words, last = words + row[4] - row[3], prefix
        if rows:
            yield table(rows)
    return of_batches


def _cut(text: Column, pieces: Column) -> Column:
    """The words of each piece, with single spaces."""
    @F.pandas_udf("array<binary>")
    def of_texts(texts: pd.Series, pieces: pd.Series) -> pd.Series:
        cut = []
        for text, stretches in zip(texts, pieces):
            words = text.encode("utf-8", "replace").split()
            cut.append([b" ".join(words[p["start"]:p["stop"]]) for p in stretches])
        return pd.Series(cut, dtype=object)
    return of_texts(text, pieces)


def _passages(text: Column, pieces: Column, size: int) -> Column:
    """Start and 128-bit hash of every passage in the pieces."""
    @F.pandas_udf("array<struct<start:int,hash:binary>>")
    def of_texts(texts: pd.Series, pieces: pd.Series) -> pd.Series:
        found = []
        for text, stretches in zip(texts, pieces):
            words = text.encode("utf-8", "replace").split()
            found.append([{"start": i, "hash": xxhash.xxh3_128_digest(b" ".join(words[i:i + size]))}
                          for p in stretches for i in range(p["start"], p["stop"] - size + 1)])
        return pd.Series(found, dtype=object)
    return of_texts(text, pieces)


def _rank(doc_id: str = "doc_id") -> Column:
    return F.coalesce(doc_id, F.lit(LAST))


def _same_document(left: str, right: str) -> Column:
    return F.expr(" and ".join(f"{left}.{name} <=> {right}.{name}" for name in DOCUMENT))


def repeated_spans(docs: DataFrame, size: int) -> DataFrame:
    """Spans of words (start, stop) that documents with smaller ids hold too.

    ``docs`` has the DOCUMENT columns and ``text``.  Spans may overlap.  All
    but the first of exact copies have one span without end.
    """
    firsts = docs.groupBy(*ROW_KEY).agg(F.min(_rank()).alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts.where("copies > 1").drop("copies"), "substring-copies")
    copies = docs.select(*DOCUMENT).join(firsts, list(ROW_KEY)).where(_rank() > F.col("first"))
    pieces = stored(docs.mapInArrow(
        _pieces(size), f"{DOCUMENT_COLUMNS}, prefix long, start int, stop int"), "substring-pieces")
    shared = pieces.groupBy("prefix").agg(
        F.min("_row_a").alias("least"), F.max("_row_a").alias("most"),
        F.sum(F.col("stop") - F.col("start")).alias("words"))
    shared = shared.where("least < most").select("prefix", "words")
    wanted = pieces.join(shared, "prefix").join(firsts, list(ROW_KEY), "left").where(
        F.col("first").isNull() | (_rank() == F.col("first")))
    wanted = stored(wanted.groupBy(*DOCUMENT, (F.col("words") > MOST_WORDS).alias("crowded")).agg(
        F.collect_set(F.struct("prefix", "start", "stop")).alias("found")), "substring-wanted")

    def texts_with(crowded: bool) -> DataFrame:
        a, b = docs.alias("a"), wanted.where(F.col("crowded") == crowded).alias("b")
        return a.join(b, _same_document("a", "b")).select("a.*", "found")

    cut = texts_with(False).select(*DOCUMENT, "found", _cut(F.col("text"), F.col("found")).alias(
        "texts")).select(*DOCUMENT, F.explode(F.arrays_zip("found", "texts")).alias("piece"))
    few = cut.select("piece.found.prefix", *DOCUMENT, "piece.found.start", "piece.found.stop",
                     "piece.texts").repartition("prefix").sortWithinPartitions("prefix")
    few = few.mapInArrow(_repeats(size), SPANS)
    many = texts_with(True).select(*DOCUMENT, F.explode(
        _passages(F.col("text"), F.col("found"), size)).alias("passage")).select(
        *DOCUMENT, "passage.*")
    least = many.groupBy("hash").agg(F.min(_rank()).alias("first"))
    many = many.join(least, "hash").where(_rank() > F.col("first")).select(
        *DOCUMENT, "start", (F.col("start") + size).alias("stop"))
    return few.union(many).union(copies.select(
        *DOCUMENT, F.lit(0).alias("start"), F.lit(2**31 - 1).alias("stop")))


def _without(text: Column, spans: Column, size: int) -> Column:
    """Words of a text, those inside its spans, and the text without these."""
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def of_texts(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = (text or "").encode("utf-8", "replace").split()
            kept = words
            if found is not None and len(words) >= size:
                drop = np.zeros(len(words), bool)
                for span in found:
                    drop[span["start"]:span["stop"]] = True
                kept = [words[i] for i in np.flatnonzero(~drop)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
    return of_texts(text, spans)


def without_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Every document ``(doc_id, text)`` without the passages of documents with smaller ids.

    A passage is ``size`` consecutive words (runs of characters other than ASCII
    white space).  Each word inside a passage that also starts in a document
    with a smaller id is removed; passages are judged on the texts as given.
    The result has ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces.

    Null and empty texts have no words.  Null ids come after all others.  Rows
    with the same id do not remove each other's words.  Other columns are
    ignored; an empty table gives an empty one.  A very long text is one row,
    but only its repeated pieces are compared.
    """
    docs = with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), ["text"])
    spans = repeated_spans(docs, size).groupBy(*DOCUMENT).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    a, b = docs.alias("a"), spans.alias("b")
    return a.join(b, _same_document("a", "b"), "left").select(
        "a.doc_id", _without(F.col("text"), F.col("spans"), size).alias("rest")).select(
        "doc_id", "rest.*")


def deduplicate_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digests of the documents table without repeated passages of 50 words."""
    rest = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
