"""Keyed sums kept current by streaming queries, and their idempotent sink.

The sink adds up each micro-batch by key and stores the sums under
``root/batch-<id>/attempt-<...>``; a micro-batch that Spark replays after a
restart finds its complete attempt and writes nothing, and an attempt
interrupted while writing never gets its ``_SUCCESS`` marker and is never
read.  The table (``read_sums``) is the sum of every key over all complete
batches.  So the streaming query keeps no state of its own, however many keys
there are.

Every ``compact_every`` micro-batches the sink folds the table into a
snapshot (published atomically under ``root/snapshots``) that records the
last batch it covers; readers start from the newest snapshot and add only
the later batches, so neither reading nor listing grows with the age of the
stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.sources import storage

SNAPSHOTS = "snapshots"
COMPACT_EVERY = 50


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch-{batch_id:012d}"


def write_sums(batch: DataFrame, batch_id: int, root: str, keys: list[str], value: str) -> bool:
    """Store the sums of one micro-batch once; False if already stored."""
    spark = batch.sparkSession
    folder = _batch_folder(root, batch_id)
    if storage.complete_attempt(spark, folder) is not None:
        return False
    sums = batch.groupBy(*keys).agg(F.sum(value).alias(value))
    storage.write_attempt(folder, lambda target: sums.write.parquet(target))
    return True


def sums_sink(root: str, keys: list[str], value: str, schema,
                 compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each micro-batch's sums and
    compacting the table every ``compact_every`` batches."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_sums(batch, batch_id, root, keys, value)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root, keys, value, schema)
    return sink


def _batch_id(name: str) -> int:
    return int(name.removeprefix("batch-"))


def _snapshot(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """Folder of the newest snapshot and the last batch it covers (-1 if none)."""
    folder = storage.latest_version(spark, f"{root.rstrip('/')}/{SNAPSHOTS}")
    if folder is None:
        return None, -1
    marker = [n for n in storage.list_names(spark, folder) if n.startswith("upto-")]
    return f"{folder}/rows", int(marker[0].removeprefix("upto-"))


def complete_batches(spark: SparkSession, root: str, after: int = -1) -> list[str]:
    """Complete change folders of the batches with an id above ``after``."""
    folders = []
    for name in storage.list_names(spark, root):
        if name.startswith("batch-") and _batch_id(name) > after:
            done = storage.complete_attempt(spark, f"{root.rstrip('/')}/{name}")
            if done is not None:
                folders.append(done)
    return folders


def read_sums(spark: SparkSession, root: str, keys: list[str], value: str,
              schema) -> DataFrame:
    """The sum of ``value`` for every key: the newest snapshot plus later batches."""
    snapshot, upto = _snapshot(spark, root)
    parts = [spark.read.parquet(f) for f in complete_batches(spark, root, upto)]
    if snapshot is not None:
        parts.append(spark.read.parquet(snapshot))
    if not parts:
        return spark.createDataFrame([], schema)
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    sums = changes.groupBy(*keys).agg(F.sum(value).alias(value))
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def compact(spark: SparkSession, root: str, keys: list[str], value: str, schema) -> None:
    """Publish the current table as a snapshot covering all complete batches."""
    _, covered = _snapshot(spark, root)
    later = [_batch_id(n) for n in storage.list_names(spark, root)
             if n.startswith("batch-") and _batch_id(n) > covered]
    done = [n for n in later if storage.complete_attempt(spark, _batch_folder(root, n)) is not None]
    if not done:
        return
    upto = max(done)
    table = read_sums(spark, root, keys, value, schema)

    def write(folder: str) -> None:
        table.write.parquet(f"{folder}/rows")
        storage.touch(spark, f"{folder}/upto-{upto}")

    storage.publish_version(spark, f"{root.rstrip('/')}/{SNAPSHOTS}", write)
