"""Find benchmark items inside documents by greedy string tiling.

A tile is a run of words that a document and an item share; tiles don't
overlap, and the longest are marked first.  The share of an item's words that
tiles cover also finds passages whose parts were put in another order.

Every tile of at least ``seed_words`` words holds a shared window of that many
words.  So one pass over the documents keeps only the runs of words made of
windows that occur in the benchmark, which is all that tiling needs; the texts
themselves are never shuffled.  The pass tests windows against a bitmap of
fixed size.  Windows that pass by chance find no partner in the join with the
benchmark's windows that follows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.llm.tables import ROW_KEY, keeps_columns, stored, with_row_key

# 8 MB of bits: with a million benchmark windows about 1 in 70 others pass.
BITMAP_BITS = 1 << 26
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_FOLD = bytes.maketrans(_PUNCTUATION + bytes(range(65, 91)),
                        b" " * len(_PUNCTUATION) + bytes(range(97, 123)))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), without ASCII punctuation."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every window of ``size`` words."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = (total ^ (total >> np.uint64(29))) * _ODD + codes[i:i + count]
    return (total ^ (total >> np.uint64(32))) * _ODD


def _marked_runs(marks: list[bool]) -> Iterator[tuple[int, int]]:
    """Starts and ends of the stretches without a mark."""
    start = None
    for i, marked in enumerate([*marks, True]):
        if not marked and start is None:
            start = i
        elif marked and start is not None:
            yield start, i
            start = None


def greedy_tiles(item: list[bytes], runs: list[list[bytes]], least: int) -> list[int]:
    """Lengths of the tiles that cover an item with words from runs of a document.

    A search looks for common windows of one length by running hashes
    (Karp-Rabin), extends each match as far as it goes, and marks the matches
    found from the longest to the shortest.  The length searched for is halved
    from there down to ``least``.
    """
    text: list[bytes | None] = [word for run in runs for word in (*run, None)]
    in_item, in_text = [False] * len(item), [word is None for word in text]
    tiles: list[int] = []
    length = max(least, min(len(item), max(map(len, runs), default=0)))
    while True:
        places = defaultdict(list)
        for start, end in _marked_runs(in_text):
            for i, code in enumerate(window_hashes(text[start:end], length).tolist(), start):
                places[code].append(i)
        matches = set()
        for start, end in _marked_runs(in_item):
            for i, code in enumerate(window_hashes(item[start:end], length).tolist(), start):
                for j in places.get(code, ()):
                    if i and j and not in_item[i - 1] and not in_text[j - 1] \
                            and item[i - 1] == text[j - 1]:
                        continue  # part of the match that starts a word earlier
                    size = 0
                    while (i + size < len(item) and not in_item[i + size]
                           and not in_text[j + size] and item[i + size] == text[j + size]):
                        size += 1
                    if size >= length:
                        matches.add((-size, i, j))
        marked = False
        for size, i, j in sorted(matches):
            if not any(in_item[i:i - size]) and not any(in_text[j:j - size]):
                in_item[i:i - size] = in_text[j:j - size] = [True] * -size
                tiles.append(-size)
                marked = True
        if matches and marked:
            continue  # shortened rests of covered matches may still be as long
        if length == least:
            return tiles
        length = max(least, length // 2)


def benchmark_windows(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Windows of the benchmark items ``(seed, times, item_id)``, and how often an item has each."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_hashes(words_of(text), seed_words), return_counts=True)
                     for text in batch.column(1).to_pylist()]
            ids = batch.column(0).take(pa.array(np.repeat(
                np.arange(len(found)), [len(seeds) for seeds, _ in found])))
            hashes, times = map(np.concatenate, zip((np.empty(0, np.uint64), np.empty(0, int)),
                                                    *found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(times), ids],
                ["seed", "times", "item_id"])

    items = benchmark.select("item_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(seeds, f"seed long, times long, item_id {kind}").distinct()


def telling_windows(seeds: DataFrame, pieces: DataFrame, seed_words: int,
                    least_coverage: float) -> DataFrame:
    """``(seed, item_id)`` without windows that an item can spare, the most common first.

    A tile of n words holds at least n / seed_words windows.  So whatever covers
    the wanted share of an item has a known least number of its windows, and
    one fewer can be left out without losing a match.  A phrase that very many
    items and documents share then no longer brings all of them together.
    """
    common = pieces.select(F.explode("seeds").alias("seed")).groupBy("seed").agg(
        F.count("*").alias("pieces"))
    item = Window.partitionBy("item_id")
    words = F.sum("times").over(item) + seed_words - 1
    spare = F.ceil(least_coverage * words / seed_words) - 1
    passed = F.sum("times").over(item.orderBy(F.desc("pieces"), "seed"))
    # Windows that no document has find nothing, but count as the item's words.
    return seeds.join(common, "seed", "left").select(
        "seed", "item_id", "pieces", spare.alias("spare"), passed.alias("passed")).where(
        "pieces is not null and passed > spare").select("seed", "item_id")


def _bitmap(seeds: DataFrame) -> bytes:
    """A bit for each seed's place; its size is fixed, whatever the benchmark's."""
    # The bitmap functions count places from one.
    place = F.shiftrightunsigned("seed", 64 - (BITMAP_BITS.bit_length() - 1)) + 1
    blocks = seeds.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = bytearray(BITMAP_BITS // 8)
    for block, part in blocks:
        bits[(block - 1) * len(part):block * len(part)] = part
    return bytes(bits)


def shared_runs(docs: DataFrame, seeds: DataFrame, seed_words: int) -> DataFrame:
    """Runs of benchmark windows in documents: ``(ROW_KEY, doc_id, seeds, runs)``.

    Only documents that hold such a window have a row.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(seeds))
    shift = np.uint64(64 - (BITMAP_BITS.bit_length() - 1))

    def runs_of(words: list[bytes], bits: np.ndarray) -> tuple[list[int], list[str]] | None:
        hashes = window_hashes(words, seed_words)
        place = hashes >> shift
        hits = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(
            np.uint8) & 1)
        if not len(hits):
            return None
        breaks = np.flatnonzero(np.diff(hits) > 1) + 1
        runs = [b" ".join(words[part[0]:part[-1] + seed_words]).decode("utf-8", "surrogatepass")
                for part in np.split(hits, breaks)]
        return np.unique(hashes[hits]).view(np.int64).tolist(), runs

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            found = [(i, runs) for i, text in enumerate(batch.column(3))
                     if (runs := runs_of(words_of(text.as_py()), bits))]
            kept = batch.select([0, 1, 2]).take(pa.array([i for i, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([x[0] for _, x in found], pa.list_(pa.int64())),
                 pa.array([x[1] for _, x in found], pa.list_(pa.string()))],
                [*ROW_KEY, "doc_id", "seeds", "runs"])

    keyed = with_row_key(docs).select(*ROW_KEY, "doc_id", "text")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(scan, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id {kind}, "
                                  "seeds array<long>, runs array<string>")


def _item_words(text: Column) -> Column:
    @F.pandas_udf("int")
    def of_items(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: len(words_of(text)))
    return of_items(text)


def tile_benchmark(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5,
                   least_coverage: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item.

    Columns: ROW_KEY, doc_id, item_id, item_words, covered_words, tiles,
    coverage.  Only pairs whose coverage is at least ``least_coverage`` are
    returned.  Items of fewer than ``seed_words`` words are found where a
    document holds them whole.  Null and empty texts and items hold nothing.
    """
    items = stored(benchmark.select("item_id", "text", F.least(
        _item_words(F.col("text")), F.lit(seed_words)).alias("size")), "benchmark-items")
    sizes = {row.size for row in items.select("size").distinct().collect()} - {0}
    found = [_tile_items(docs, items.where(F.col("size") == size), size, least_coverage)
             for size in sorted(sizes | {seed_words}, reverse=True)]
    return reduce(DataFrame.unionByName, found)


def _tile_items(docs: DataFrame, benchmark: DataFrame, seed_words: int,
                least_coverage: float) -> DataFrame:
    """The same for items of at least ``seed_words`` words."""
    seeds = stored(benchmark_windows(benchmark, seed_words), "benchmark-windows")
    hits = stored(shared_runs(docs, seeds, seed_words).withColumn(
        "piece", F.xxhash64("runs")), "benchmark-runs")
    # Copies of a document share their runs: each set of runs is tiled once.
    pieces = hits.groupBy("piece").agg(F.first("seeds").alias("seeds"),
                                       F.first("runs").alias("runs"))
    telling = telling_windows(seeds, pieces, seed_words, least_coverage)
    pairs = pieces.select("piece", F.explode("seeds").alias("seed")).join(
        telling, "seed").select("piece", "item_id").distinct()
    tiled = (pairs.join(pieces.select("piece", "runs"), "piece")
             .join(benchmark.select("item_id", F.col("text").alias("item")), "item_id")
             .select("piece", "item_id", "runs", "item"))

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for runs, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                item = words_of(text)
                tiles = greedy_tiles(item, [words_of(run) for run in runs], seed_words)
                rows.append((len(item), sum(tiles), len(tiles)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 *[pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]],
                ["piece", "item_id", "item_words", "covered_words", "tiles"])

    kind = tiled.schema["item_id"].dataType.simpleString()
    covered = tiled.mapInArrow(tile, f"piece long, item_id {kind}, item_words long, "
                                     "covered_words long, tiles long")
    coverage = F.col("covered_words") / F.greatest("item_words", F.lit(1))
    covered = covered.withColumn("coverage", coverage).where(
        F.col("coverage") >= least_coverage)
    return hits.select(*ROW_KEY, "doc_id", "piece").join(covered, "piece").drop("piece")


@keeps_columns
def without_benchmark(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = stored(tile_benchmark(docs, benchmark, **settings).select(*ROW_KEY).distinct(),
                   "benchmark-documents")
    return with_row_key(docs).join(found, list(ROW_KEY), "left_anti").select(
        *[F.col(f"`{name}`") for name in docs.columns])


def tile_benchmark_table(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents table, with their coverage."""
    return tile_benchmark(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet")).drop(*ROW_KEY)
