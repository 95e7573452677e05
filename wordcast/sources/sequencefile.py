"""Corpora as delivered: Hadoop sequence files of (long key, text value), or text lines.

Spark has no DataFrame reader for sequence files, so records come in through
``SparkContext.sequenceFile`` and every record crosses into Python once; they go
back as Arrow blocks of many records.  Jobs run on a Parquet copy
(:func:`import_corpora`), which gives column pruning and vectorised scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.sources import storage
from wordcast.sources.corpus import CorpusTables, line_counts
from wordcast.sources.text_tables import read_lines


# Characters of a block of records; one record may be longer.
BLOCK_SIZE = 1 << 20
RECORD_SIZE = 16  # what a record counts besides its text


def pack(batch: pa.RecordBatch) -> bytes:
    """The rows of a batch as one value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpack(block: bytes | pa.Buffer) -> Iterator[pa.RecordBatch]:
    yield from pa.ipc.open_stream(block)


def _block(keys: list[int], values: list[str | None]) -> tuple[bytes]:
    return (pack(pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(values, pa.string())], ["key", "value"])),)


def record_blocks(records: Iterable[tuple]) -> Iterator[tuple[bytes]]:
    """Records ``(key, value)`` in blocks of limited size; a key that is no integer becomes 0."""
    keys, values, size = [], [], 0
    for key, value in records:
        if value is not None:
            value = str(value)
            size += len(value)
        keys.append(key if type(key) is int else 0)
        values.append(value)
        size += RECORD_SIZE
        if size >= BLOCK_SIZE:
            yield _block(keys, values)
            keys, values, size = [], [], 0
    if keys:
        yield _block(keys, values)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            yield from unpack(block.as_buffer())


def read_sequencefile(spark: SparkSession, path: str, min_partitions: int | None = None
                      ) -> DataFrame:
    """Records ``(key long, value string)`` of a sequence file or folder.

    Integer keys of any Writable width become 64-bit values; text values are
    decoded as UTF-8, tabs and quotes included.
    """
    records = spark.sparkContext.sequenceFile(path, minSplits=min_partitions)
    blocks = spark.createDataFrame(records.mapPartitions(record_blocks), "block binary",
                                   verifySchema=False)
    return blocks.mapInArrow(_records, schemas.CORPUS_LINES)


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a plain-text corpus, with made-up keys that differ from each other."""
    return read_lines(spark, path).select(F.monotonically_increasing_id().alias("key"), "value")


READERS = {"sequence": read_sequencefile, "text": read_text_corpus}


def import_corpora(spark: SparkSession, paths: list[str], kind: str, root: str) -> CorpusTables:
    """Copy the delivered 1-, 2- and 3-gram corpora to Parquet tables under ``root``.

    ``kind`` is one of READERS.  A corpus that was copied whole before is not
    copied again.  Lines and bad lines are counted while they are copied, unless
    a corpus was there before.  A copy has no shuffle, and of such a job Spark
    counts every task once, however often it runs.
    """
    folders, counts = [], []
    for n, path in enumerate(paths, 1):
        totals = Observation()
        folder, copied = storage.ensure_stage(
            spark, f"{root.rstrip('/')}/gram{n}",
            lambda path=path, totals=totals: READERS[kind](spark, path).observe(
                totals, *line_counts()),
            lambda df, target: df.write.parquet(target))
        folders.append(folder)
        if copied:
            counts.append((n, totals.get["lines"], totals.get["bad"]))
    return CorpusTables(*folders, line_counts=tuple(counts) if len(counts) == len(paths) else ())
