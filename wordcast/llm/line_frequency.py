"""Quality rules: repeated text inside a document, and lines that recur across a host.

A line that many different documents of one host share is boilerplate (menus,
licence notes, "read more").  Lines are normalised and hashed, the distinct
documents per host and line are counted, lines above the limit (a share of the
host's documents, with a minimum) are removed, and a document that loses most
of its words that way is rejected.

Copies are a matter for deduplication, not boilerplate.  Equal texts count once
per line, and near copies do not count: what surrounds the line must be the
document's own.  A line is not a document's own if many texts of the host hold
it, or its first or last words, which a line keeps when a word in it is changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.tables import ROW_KEY, keeps_columns, same, stored, with_row_key

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long")


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Equal numbers for equal pairs, different ones for different pairs."""
    size = int(second.max()) + 1
    return np.unique(first * size + second, return_inverse=True)[1]


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """A number for each window of five words, equal for equal windows only.

    ``words`` are numbers below ``size``.  They are the digits of the window's
    number, unless that would not fit into 64 bits.
    """
    if size ** WINDOW < 2 ** 63:
        windows = words[:1 - WINDOW]
        for offset in range(1, WINDOW):
            windows = windows * size + words[offset:len(words) + 1 - WINDOW + offset]
        return windows
    twos = _numbered(words[:-1], words[1:])
    fours = _numbered(twos[:-2], twos[2:])
    return _numbered(fours[:-1], words[4:])


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of five words that occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ones = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = _windows(ones, len(numbers))
    in_order = np.sort(windows)
    repeated = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(repeated):
        return 0
    again = np.flatnonzero(np.isin(windows, repeated))
    inside = np.zeros(len(words), bool)
    for offset in range(WINDOW):
        inside[again + offset] = True
    return int(np.count_nonzero(inside))


def text_figures(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of one text."""
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    spaces = len(data) - len(data.translate(None, SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)),
            repeated_words(words))


def figures(text: Column) -> Column:
    """The figures of each text as a struct."""
    names = [part.split()[0] for part in FIGURES.split(", ")]

    @F.pandas_udf(FIGURES)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_figures(text) for text in texts], columns=names)
    return of_texts(text)


def normalised(line: Column) -> Column:
    """Lower case, numbers as 0, runs of white space as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\s+", " "), r"[0-9]+", "0"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(normalised(line))


def _words(line: Column) -> Column:
    """Words of a normalised line: one more than its spaces, as these are single."""
    letters = F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(line == "", 0).otherwise(F.octet_length(line) - letters + 1)


def _end(line: Column, line_words: Column, words: int) -> Column:
    """Hash of the first (or, if negative, last) words of a line, at most half of it."""
    half = F.greatest(F.lit(1), F.floor(line_words / 2)).cast("int")
    number = F.least(half, F.lit(abs(words))) * (1 if words > 0 else -1)
    return F.xxhash64(F.lit(words), F.call_function("substring_index", line, F.lit(" "), number))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def measured_lines(text: Column) -> Column:
    """Each line of a text as (hash, head, tail, words)."""
    lines = F.transform(F.transform(_lines(text), normalised), lambda line: F.struct(
        line.alias("line"), _words(line).alias("words")))
    return F.transform(lines, lambda x: F.struct(
        F.xxhash64(x.line).alias("hash"), _end(x.line, x.words, WINDOW).alias("head"),
        _end(x.line, x.words, -WINDOW).alias("tail"), x.words.alias("words")))


def measure(docs: DataFrame) -> DataFrame:
    """One narrow row per document: key, figures, and its lines as (hash, head, tail, words)."""
    return stored(
        with_row_key(docs).select(
            *ROW_KEY, "doc_id", F.col("source").alias("host"),
            F.xxhash64("text").alias("text_hash"), measured_lines(F.col("text")).alias("lines"),
            figures(F.col("text")).alias("figures"))
        .select(*ROW_KEY, "doc_id", "host", "text_hash", "lines", "figures.*"), "quality-figures")


def _limits(measured: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """How many different texts of each host may hold a line."""
    return (measured.select("host", "text_hash").distinct().groupBy("host")
            .agg(F.greatest(F.lit(float(max_documents)), max_share * F.count("*")).alias("limit")))


def boilerplate_lines(measured: DataFrame, max_documents: int, max_share: float,
                      least_own: float = 0.25) -> DataFrame:
    """Lines (host, hash) that more texts with words of their own hold than the host's limit."""
    pieces = F.array("line.hash", "line.head", "line.tail")
    lines = measured.select("host", "text_hash", "n_words", F.posexplode("lines").alias(
        "position", "line")).where("line.words > 0")
    lines = lines.select("host", "text_hash", "n_words", "position", "line.hash", "line.words",
                         F.explode(pieces).alias("piece"))
    # Half the limit, as some copies differ in the piece itself.
    familiar = (lines.select("host", "text_hash", "piece").distinct()
                .groupBy("host", "piece").agg(F.count("*").alias("texts"))
                .where(2 * F.col("texts") > max_documents))
    a, b = familiar.alias("a"), _limits(measured, max_documents, max_share).alias("b")
    familiar = stored(a.join(b, same(F.col("a.host"), F.col("b.host"))).where(
        "2 * texts > limit").select("a.host", "piece", "texts", "limit"), "quality-pieces")
    a, b = lines.alias("a"), familiar.alias("b")
    frequent = (F.col("a.piece") == F.col("hash")) & (F.col("texts") > F.col("limit"))
    texts = (a.join(b, same(F.col("a.host"), F.col("b.host"))
                    & (F.col("a.piece") == F.col("b.piece")))
             .groupBy("a.host", "text_hash", "n_words")
             .agg(F.collect_set(F.struct("position", "words")).alias("familiar"),
                  F.collect_set(F.when(frequent, F.struct("hash", "limit"))).alias("frequent")))
    own = F.col("n_words") - F.aggregate("familiar", F.lit(0).cast("long"),
                                         lambda total, x: total + x["words"])
    return (texts.where(own >= least_own * F.col("n_words"))
            .select("host", F.explode("frequent").alias("line"))
            .groupBy("host", "line.hash").agg(F.count("*").alias("documents"),
                                              F.max("line.limit").alias("limit"))
            .where("documents > limit").select("host", "hash", "documents"))


def judge_documents(docs: DataFrame, max_documents: int = 10, max_share: float = 0.02,
                    least_left: float = 0.5, least_words: int = 10,
                    most_repeated_percent: int = 20) -> DataFrame:
    """One row per document: figures, base_failed, the boilerplate hashes, and kept.

    base_failed: fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` of the words inside repeated windows of five.  A
    document is depleted, and rejected, if less than ``least_left`` of its
    words remain without boilerplate.  Null or empty text has no words and is
    rejected; null hosts form one host; repeated rows get equal verdicts.
    """
    measured = measure(docs)
    common = stored(boilerplate_lines(measured, max_documents, max_share), "quality-lines")
    lines = measured.select(*ROW_KEY, "host", F.posexplode("lines").alias("position", "line"))
    lines = lines.where("line.words > 0").select(
        *ROW_KEY, "host", "position", "line.hash", "line.words")
    a, b = lines.alias("a"), common.alias("b")
    # A set, because repeated rows share their key.
    removed = (a.join(b, same(F.col("a.host"), F.col("b.host"))
                      & (F.col("a.hash") == F.col("b.hash")))
               .groupBy(*ROW_KEY)
               .agg(F.collect_set(F.struct("position", "a.hash", "words")).alias("removed")))
    judged = measured.drop("lines").join(removed, list(ROW_KEY), "left")
    lost = F.coalesce(F.aggregate("removed", F.lit(0).cast("long"),
                                  lambda total, x: total + x["words"]), F.lit(0))
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    depleted = (F.col("n_words") - lost) < F.lit(least_left) * F.col("n_words")
    return judged.select(
        *ROW_KEY, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", failed.alias("base_failed"), lost.alias("boilerplate_words"),
        F.array_distinct(F.col("removed.hash")).alias("boilerplate"),
        (~failed & ~depleted).alias("kept"))


@keeps_columns
def cleaned_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents kept, without their boilerplate lines; n_chars follows the text."""
    verdicts = stored(
        judge_documents(docs, **limits).where("kept").select(
            *ROW_KEY, F.col("boilerplate").alias("_boilerplate")).dropDuplicates(list(ROW_KEY)), "quality-verdicts")
    kept = with_row_key(docs).join(verdicts, list(ROW_KEY))
    rest = F.array_join(F.filter(_lines(F.col("text")), lambda x: ~F.array_contains(
        "_boilerplate", _line_hash(x))), "\n")
    untouched = F.col("_boilerplate").isNull()
    cleaned = kept.withColumn("text", F.when(untouched, F.col("text")).otherwise(rest))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(untouched, F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(f"`{name}`") for name in docs.columns])


def judge_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict for every document of the documents table."""
    return judge_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "boilerplate_words")
