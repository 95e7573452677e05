"""From records to words: token expansion, n-gram prefixes, records from text.

A record is ``(key, ngram, year, match_count)``.  Its words are the pieces of
``ngram`` between single spaces (empty pieces dropped), compared as exact
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import TOTAL_WORD, join_words, ngram_tokens, whitespace_tokens

WORD_COLUMNS = ("w1", "w2", "w3")


def unigram_tokens(records: DataFrame, keep_year: bool = False) -> DataFrame:
    """One row per record and *distinct* word other than ``*``.

    A record 'c c' adds its count to c once; 'd e' adds it to both words; a
    record of only '*' gives no row.  Output ``(key, w, match_count)`` and the
    year when ``keep_year``.
    """
    words = F.array_distinct(F.array_remove(ngram_tokens(F.col("ngram")), TOTAL_WORD))
    extra = ["year"] if keep_year else []
    return records.select("key", *extra, F.explode(words).alias("w"), "match_count") \
        .select("key", "w", *extra, "match_count")


def ngram_prefix(records: DataFrame, n: int, keep_year: bool = False) -> DataFrame:
    """First ``n`` words of every record with at least ``n`` words.

    Shorter records are dropped; longer ones are cut and so merge with their
    prefix.  Output ``(key, w1, ..., wn, match_count)``.
    """
    if n not in (2, 3):
        raise ValueError("n must be 2 or 3")
    tokens = ngram_tokens(F.col("ngram"))
    extra = ["year"] if keep_year else []
    with_tokens = records.select("key", *extra, tokens.alias("_tokens"), "match_count")
    words = [F.get(F.col("_tokens"), i).alias(WORD_COLUMNS[i]) for i in range(n)]
    return (with_tokens.where(F.size("_tokens") >= n)
            .select("key", *words, *extra, "match_count"))


def word_runs(documents: DataFrame, n: int, weight=None) -> DataFrame:
    """Each word of each document with the ``n - 1`` words after it, null past the end.

    Words are maximal runs of characters other than space, tab, CR and LF.  Output
    ``(doc_id, match_count, pos, w1..wn)`` with ``match_count`` given by ``weight`` (a
    column over the document row, default 1).  A row holds only its own words: carrying
    the whole text along would cost the square of its length.
    """
    weight = F.lit(1).cast("long") if weight is None else weight.cast("long")
    tokenised = documents.where(F.col("text").isNotNull()).select(
        "doc_id", weight.alias("match_count"), whitespace_tokens(F.col("text")).alias("_t"))
    shifted = [F.slice("_t", i + 1, F.size("_t")).alias(WORD_COLUMNS[i]) for i in range(n)]
    return tokenised.select("doc_id", "match_count", F.posexplode(F.arrays_zip(*shifted)).alias(
        "pos", "_run")).select("doc_id", "match_count", "pos", *(
            F.col("_run")[name].alias(name) for name in WORD_COLUMNS[:n]))


def text_ngram_words(documents: DataFrame, n: int, weight=None) -> DataFrame:
    """Every run of ``n`` consecutive words of each document, as word columns.

    Runs cross line breaks but never documents.  Output
    ``(doc_id, pos, w1..wn, match_count)``, see :func:`word_runs`.
    """
    words = WORD_COLUMNS[:n]
    return word_runs(documents, n, weight).where(F.col(words[-1]).isNotNull()).select(
        "doc_id", "pos", *words, "match_count")


def records_from_text(documents: DataFrame, n: int, weight=None) -> DataFrame:
    """n-gram records of raw text: ``(doc_id, n, pos, ngram, year, match_count)``.

    ``ngram`` is the words joined by single spaces and ``year`` is null, the
    same shape as the records of a counted corpus.
    """
    grams = text_ngram_words(documents, n, weight)
    return grams.select("doc_id", F.lit(n).cast("int").alias("n"), "pos",
                        join_words(*WORD_COLUMNS[:n]).alias("ngram"),
                        F.lit(None).cast("int").alias("year"), "match_count")


def records_from_text_all(documents: DataFrame, sizes=(1, 2, 3), weight=None) -> DataFrame:
    """Records of every n in ``sizes`` from one pass over the text.

    Each word position yields up to one record per n (fewer near the end of
    a document), so the documents are tokenised and exploded once.
    """
    # The text of n words is null where one of them is missing.
    grams = [F.struct(F.lit(n).cast("int").alias("n"), F.concat(*[
        part for name in WORD_COLUMNS[:n] for part in (F.lit(" "), F.col(name))][1:]).alias("ngram"))
        for n in sizes]
    return (word_runs(documents, max(sizes), weight)
            .select("doc_id", "pos", "match_count", F.inline(F.array(*grams)))
            .where(F.col("ngram").isNotNull())
            .select("doc_id", "n", "pos", "ngram", F.lit(None).cast("int").alias("year"),
                    "match_count"))


def document_weight() -> "F.Column":
    """Record weight used for documents: 1 + doc_id mod 3.

    Weights other than 1 make a count that adds rows instead of match counts
    visibly wrong.
    """
    return F.lit(1) + F.pmod(F.col("doc_id"), F.lit(3))
