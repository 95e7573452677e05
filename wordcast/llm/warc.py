"""Write pages as WARC archives, and read such archives.

The records are sorted by URL over all shards, and each shard writes its part
in order into gzip files of a limited compressed size, every record its own
gzip member.  Shards start at fixed shares of the payload bytes, so the same
pages always give the same files, byte for byte.  A task writes under a
temporary name and renames the finished file; a task that is repeated after a
lost executor writes the same file again.  Readers go by the manifest, which
Spark commits once all files are in place.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.running import with_total_before
from wordcast.llm.tables import same, stored
from wordcast.session import new_work_dir

LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, compressed_bytes long, sha1 string"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, payload string")


def address(folder: str) -> str:
    """A folder as Arrow names it: Hadoop has other schemes for local files and S3."""
    for theirs, ours in (("file:///", "/"), ("s3a://", "s3://"), ("s3n://", "s3://")):
        if folder.startswith(theirs):
            return ours + folder.removeprefix(theirs)
    return folder


def _located(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    return FileSystem.from_uri(address(folder))


def _member(headers: dict[str, str], block: bytes) -> bytes:
    """One record, compressed on its own and without a time stamp."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return gzip.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n", mtime=0)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record if the payload is kept by another page."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return _member(headers, block)


class _ShardFiles:
    """Writes the records of shards one after another, each file up to a size."""

    def __init__(self, folder: str, roll_bytes: int, date: str) -> None:
        self.system, self.path = _located(folder)
        self.roll_bytes, self.date = roll_bytes, date
        self.shard, self.number, self.out = None, 0, None

    def add(self, shard: int, record: bytes) -> list[tuple]:
        done = []
        if shard != self.shard or self.size >= self.roll_bytes:
            done = self.close()
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.size, self.records = shard, 0, 0
            self.name = f"pages-{shard:05d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.digest = self.system.open_output_stream(self.temporary), hashlib.sha1()
            self._write(_member({
                "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>",
                "WARC-Date": self.date, "WARC-Filename": self.name,
                "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._write(record)
        self.records += 1
        return done

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.size += len(data)

    def close(self) -> list[tuple]:
        if self.out is None:
            return []
        self.out.close()
        self.system.move(self.temporary, f"{self.path}/{self.name}")
        self.out = None
        return [(self.name, self.records, self.size, self.digest.hexdigest())]


def shard_numbers(pages: DataFrame, least: int, shard_bytes: int) -> tuple[Column, int]:
    """The shard of a row of ``pages`` by (url, page_id), and how many shards there are.

    Shards hold equal shares of all bytes, at most about ``shard_bytes`` each.
    Every task gets the list of their first keys, an entry per shard.
    """
    # Rows without a page_id come first.
    key = [F.col("url"), F.coalesce("page_id", F.lit(-1 << 63)).alias("page_id")]
    sizes = pages.select(*key, (F.octet_length("payload") + 500).alias("size"))
    placed = stored(with_total_before(sizes, [], ["url", "page_id"], "size", "before"),
                    "warc-order")
    total = placed.agg(F.sum("size")).first()[0] or 1
    shards = max(least, -(-total // shard_bytes))
    # Whole numbers up to 10**38, so that limits between shards are exact.
    share = F.floor(F.col("before").cast("decimal(20,0)") * shards / F.lit(total))
    firsts = placed.groupBy(share.alias("share")).agg(
        F.min(F.struct("url", "page_id")).alias("first")).where("share > 0").select("first.*")
    starts = sorted(tuple(row) for row in firsts.collect())

    @F.pandas_udf("int")
    def shard(urls: pd.Series, page_ids: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(starts, row) for row in zip(urls, page_ids)], dtype="int32")

    return shard(*key), shards


def write_pages(pages: DataFrame, folder: str, shards: int = 64, roll_bytes: int = 1 << 28,
                date: str = "2000-01-01T00:00:00Z", shard_bytes: int = 1 << 30) -> DataFrame:
    """Write a record for every row of ``(page_id, url, html)``; returns the manifest.

    Of rows with equal payloads of at least 1000 bytes, the one with the
    largest page_id is the response and the others revisit it.  Null html is
    an empty payload, null urls are empty.  A row that occurs twice is
    written twice.  An empty table gives an empty manifest and no files.
    There are at least ``shards`` shards, and more if they would exceed
    ``shard_bytes`` of payload; a task writes one.
    """
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    records = records.withColumn("digest", F.sha1("payload"))
    kept = stored(records.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
                  .groupBy("digest").agg(F.max("page_id").alias("response"),
                                         F.count("*").alias("n")).where("n > 1").drop("n"),
                  "warc-responses")
    shard, shards = shard_numbers(records, shards, shard_bytes)
    planned = records.join(kept, "digest", "left").select(
        shard.alias("shard"), "page_id", "url", "payload", "digest",
        F.when(~same(F.col("response"), F.col("page_id")), F.col("response")).alias("refers_to"))
    planned = planned.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "url", "page_id")
    system, path = _located(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _ShardFiles(folder, roll_bytes, date)

        def listed(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in done], kind) for i, kind in enumerate(
                    (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["file", "records", "compressed_bytes", "sha1"])

        for batch in batches:
            columns = [batch.column(i) for i in range(6)]
            for i in range(batch.num_rows):
                number, page_id, url, payload, digest, refers_to = (c[i].as_py() for c in columns)
                if done := files.add(number, page_record(
                        page_id, url, payload, digest, refers_to, date)):
                    yield listed(done)
        yield listed(files.close())

    planned.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _headers(source) -> dict[str, str]:
    """Header fields up to the empty line; none at the end of the file."""
    first = source.readline()
    if not first:
        return {}
    fields = {"": first.decode().strip()}
    while line := source.readline().decode("utf-8", "replace").rstrip("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_records(source) -> Iterator[tuple]:
    """The page records of an open, decompressed archive, as tuples of RECORDS."""
    while fields := _headers(source):
        block = source.read(int(fields["content-length"]))
        source.read(4)
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(head.lower().split(b"content-length:")[1].split()[0])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and (
                len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        page, refers = (fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
                        for name in ("warc-record-id", "warc-refers-to"))
        yield (int(page) if page else None, fields["warc-target-uri"], fields["warc-type"], size,
               digest, int(refers) if refers else None,
               payload.decode("utf-8", "replace") if fields["warc-type"] == "response" else None)


def read_pages(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The page records of all files in the manifest of an archive folder."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string()}[part.split()[1]]
             for part in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _located(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with system.open_input_stream(f"{path}/{file}", compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as source:
                    rows, size = [], 0
                    for row in read_records(source):
                        rows.append(row if with_payload else (*row[:-1], None))
                        size += row[3] if with_payload else 100
                        if size >= 1 << 23:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # A given number of partitions is not merged, however short the list is.
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, RECORDS)


def archive_pages_table(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole pages table, then read the record of every page back."""
    archive = new_work_dir(spark, "warc")
    write_pages(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_pages(spark, archive, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
