"""Near duplicates by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``distance`` bits apart have a common variant within
half that distance of both.  So every distinct fingerprint emits all variants
in that ball, and those that share a variant are compared.

Shuffling each variant as a row would move thousands of rows per fingerprint.
Instead the shuffle is on the leading bits: a fingerprint is sent once to each
cell that its variants' leading bits name (137 cells for 16 bits and a radius
of two), and the flips of the other bits are made where they are compared.
Every variant still meets every equal one.  Cells whose fingerprints have too
many variants are split by further leading bits, down to single variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.llm.components import connected_components
from wordcast.llm.tables import ROW_KEY, keeps_columns, stored, with_row_key

SEED = 42
# Rows a task gathers before it compares them; whole cells stay together.
ROWS_AT_ONCE = 100_000
# Variants compared at a time, and the most that one cell may have.
MOST_VARIANTS = 2_000_000
SPLIT_BITS = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    parts = words if shingle == 1 else map(
        b" ".join, zip(*[words[i:] for i in range(shingle)]))
    hashes = np.array([xxhash.xxh64_intdigest(part, SEED) for part in parts], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")
    return of_texts(text)


def _flips(bits: range, most: int) -> list[int]:
    """Masks with up to ``most`` of the given bits set."""
    return [sum(1 << bit for bit in chosen)
            for n in range(most + 1) for chosen in combinations(bits, n)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


class _Forest:
    """Joins sets of fingerprints and tells which links did join two."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def joins(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b


def _variants(low_bits: int, flips: int) -> int:
    """How many variants up to ``flips`` changes of the low bits give."""
    return sum(comb(low_bits, n) for n in range(flips + 1))


def _links(cells: np.ndarray, prints: np.ndarray, distance: int, low_bits: int) -> np.ndarray:
    """Pairs of fingerprints that share a variant in one of the (whole) cells."""
    half = (distance + 1) // 2
    used = np.bitwise_count(cells ^ (prints >> np.uint64(low_bits)))
    low = np.uint64((1 << low_bits) - 1)
    variants, owners, flips = [], [], []
    for n in range(half + 1):
        own = np.flatnonzero(used == n)
        masks = np.array(_flips(range(low_bits), half - n), np.uint64)
        base = (cells[own] << np.uint64(low_bits)) | (prints[own] & low)
        variants.append((base[:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
        flips.append(np.tile(np.bitwise_count(masks) + np.uint8(n), len(own)))
    variant = np.concatenate(variants)
    ordered = np.sort(variant)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return np.empty((0, 2), np.uint64)
    at = np.searchsorted(shared, variant)
    at[at == len(shared)] = 0
    hit = np.flatnonzero(shared[at] == variant)
    group, owner, flip = at[hit], np.concatenate(owners)[hit], np.concatenate(flips)[hit]
    # Link each group to its member nearest to the variant.
    order = np.lexsort((flip, group))
    group, owner = group[order], prints[owner[order]]
    first = np.r_[True, group[1:] != group[:-1]]
    centre = owner[np.flatnonzero(first)[np.cumsum(first) - 1]]
    pairs = np.stack([centre, owner], axis=1)
    apart = np.bitwise_count(centre ^ owner)
    return np.unique(pairs[(apart > 0) & (apart <= distance)], axis=0)


def cells_of(prints: DataFrame, distance: int, cell_bits: int, most: int) -> DataFrame:
    """Rows ``(low_bits, cell, print)``: the cells in which each fingerprint has variants.

    A cell is named by all but the ``low_bits`` last bits of its variants, and
    has at most ``most`` variants unless it is a single one.
    """
    half, high = (distance + 1) // 2, 64
    flipped = F.bit_count(F.col("variant").bitwiseXOR(F.col("print"))) + 1
    name = F.col(prints.columns[0])
    rows, low_bits, parts = prints.distinct().select(
        name.alias("print"), name.alias("variant")), 64 - cell_bits, []
    while True:
        masks = F.array(*[F.array(*[F.lit(_signed(mask)) for mask in _flips(
            range(low_bits, high), half - n)]) for n in range(half + 1)])
        rows = rows.select("print", "variant", F.explode(F.element_at(masks, flipped)).alias(
            "mask")).select("print", F.col("variant").bitwiseXOR(F.col("mask")).alias("variant"))
        rows = rows.withColumn("cell", F.shiftrightunsigned("variant", low_bits))
        part = rows.select(F.lit(low_bits).cast("long").alias("low_bits"), "cell", "print")
        if low_bits == 0:
            break
        sizes = F.array(*[F.lit(_variants(low_bits, half - n)) for n in range(half + 1)])
        crowded = stored(rows.groupBy("cell").agg(
            F.sum(F.element_at(sizes, flipped)).alias("variants")).where(
            F.col("variants") > most).select("cell"), "simhash-crowded")
        if crowded.isEmpty():
            break
        parts.append(part.join(crowded, "cell", "left_anti").select(part.columns))
        rows = stored(rows.join(crowded, "cell", "left_semi").select("print", "variant"),
                      "simhash-split")
        high, low_bits = low_bits, max(0, low_bits - SPLIT_BITS)
    for other in parts:
        part = part.union(other)
    return part


def near_links(prints: DataFrame, distance: int, cell_bits: int = 16,
               most: int = MOST_VARIANTS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints up to ``distance`` bits apart.

    ``prints`` has one long column.  Among many fingerprints close to each
    other not all pairs are returned, only links that join them.
    """
    half = (distance + 1) // 2
    sent = cells_of(prints, distance, cell_bits, most)
    # The full order makes a repeated task return the same links.
    sent = sent.repartition("low_bits", "cell").sortWithinPartitions("low_bits", "cell", "print")

    def links_of(rows: np.ndarray) -> Iterator[list[int]]:
        """Links within whole cells, a bounded number of variants at a time."""
        for low_bits in np.unique(rows[0]).tolist():
            cells, prints_ = rows[1:, rows[0] == low_bits].view(np.uint64)
            used = np.bitwise_count(cells ^ (prints_ >> np.uint64(low_bits)))
            sizes = np.array([_variants(low_bits, half - n) for n in range(half + 1)])
            total = np.r_[0, np.cumsum(sizes[used])]
            ends = np.r_[np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells)]
            start = 0
            while start < len(cells):
                fits = np.searchsorted(total[ends], total[start] + most, "right") - 1
                end = int(ends[max(fits, np.searchsorted(ends, start, "right"))])
                yield from _links(cells[start:end], prints_[start:end], distance,
                                  low_bits).view(np.int64).tolist()
                start = end

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _Forest()
        held: list[np.ndarray] = []

        def found(whole: bool) -> pa.RecordBatch:
            nonlocal held
            rows = np.concatenate(held, axis=1)
            last = (rows[:2] == rows[:2, -1:]).all(axis=0)
            end = rows.shape[1] if whole else int(np.argmax(last))
            held = [rows[:, end:]]
            links = [pair for pair in links_of(rows[:, :end]) if forest.joins(*pair)]
            return pa.RecordBatch.from_arrays(
                [pa.array([pair[i] for pair in links], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(rows.shape[1] for rows in held) >= ROWS_AT_ONCE:
                yield found(whole=False)
        if sum(rows.shape[1] for rows in held):
            yield found(whole=True)

    return sent.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    cell_bits: int = 16) -> tuple[DataFrame, DataFrame]:
    """Documents ``(ROW_KEY, doc_id, print)``, and the group of every fingerprint.

    The groups ``(print, component_id, keeper)`` name the smallest doc_id that
    can be reached over links and the row (as a struct) to keep.  Texts
    without words have fingerprint zero and are linked like any other.
    Documents with a null id are last in order; a group of only such has a
    null component_id.
    """
    marked = stored(with_row_key(docs).select(
        *ROW_KEY, "doc_id", fingerprints(F.col("text"), shingle).alias("print")), "simhash")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)
    prints = stored(marked.groupBy("print").agg(F.min(row).alias("least")), "simhash-prints")
    roots = connected_components(near_links(prints.select("print"), distance, cell_bits))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("keeper"))
    return marked, rooted.join(groups, "root").select(
        "print", F.col("keeper.doc_id").alias("component_id"), "keeper")


def near_duplicate_groups(docs: DataFrame, **settings) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document."""
    marked, groups = near_duplicates(docs, **settings)
    return marked.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


@keeps_columns
def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group: that with the smallest doc_id; of repeated rows one stays."""
    _, groups = near_duplicates(docs, **settings)
    keepers = stored(groups.select(*[F.col(f"keeper.{name}") for name in ROW_KEY]).distinct(),
                     "simhash-keepers")
    kept = with_row_key(docs).join(keepers, list(ROW_KEY))
    # Repeated rows share their key; the join has already brought them together in order.
    number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return kept.withColumn("_number", number).where("_number = 1").select(
        *[F.col(f"`{name}`") for name in docs.columns])


def near_duplicates_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
