"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
length is prime.  The shards take turns, each claiming the first slot on its
list that is still free, until the table is full.  A document's hash names a
slot and the slot its shard.  All shards get nearly equal parts, and when a
shard is added or removed few documents move between the others.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The position in ``shards`` of the owner of each slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    first = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    stride = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1, np.int32)
    free = slots
    while True:
        for shard in range(len(shards)):
            while owner[first[shard]] >= 0:
                first[shard] = (first[shard] + stride[shard]) % slots
            owner[first[shard]] = shard
            free -= 1
            if not free:
                return owner


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS, seed: int = 0) -> DataFrame:
    """Add the columns ``slot`` and ``shard``; columns of these names are replaced.

    The slot comes from the doc_id, or from the text where that is null, so
    copies of a row stay together and a large group of documents (a source, a
    set of copies) is spread evenly.  The table is broadcast: it has one short
    row per slot, whatever the size of the data.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots).tolist())],
        "slot int, shard string")
    named = F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.lit(seed), "doc_id")).otherwise(
        F.xxhash64(F.lit(seed), "text"))
    rest = docs.drop("slot", "shard")
    return rest.withColumn("slot", F.pmod(named, F.lit(slots)).cast("int")).join(
        F.broadcast(table), "slot").select(
        *[F.col(f"`{name}`") for name in rest.columns], "slot", "shard")


def shard_names(count: int) -> list[str]:
    return [f"shard-{number:05d}" for number in range(count)]


def place_documents_table(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """Slot and shard of every document of the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return place(docs, shard_names(shards)).select("doc_id", "slot", "shard")
