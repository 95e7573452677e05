"""Atomic publishing of tables, and stage outputs that survive restarts.

Nothing here deletes or overwrites existing data:

* :func:`publish_version` writes a complete new version of a table into its
  own folder and only then drops a small marker naming it.  Readers
  (:func:`latest_version`) take the newest marked version, so they see either
  the previous or the new table, never a mix; a version whose write failed is
  never marked and never read.
* :func:`write_attempt` writes one attempt of a stage output into a fresh
  folder; Spark's commit protocol creates ``_SUCCESS`` only after every task
  output is in place, so an attempt is complete exactly when that marker is
  there (:func:`complete_attempt`).  An interrupted attempt is simply never
  read again.

Folder listings go through the Hadoop FileSystem of the session, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSIONS = "versions"
PUBLISHED = "published"
# Bytes of stored files for a task to read.
TASK_SIZE = 128 << 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when the folder is missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(p))


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Total length of all files below a folder."""
    fs, p = _fs(spark, folder)
    return int(fs.getContentSummary(p).getLength())


def in_fewer_tasks(stored: DataFrame) -> DataFrame:
    """A stored table of many small files, read by as many tasks as its size calls for.

    Spark counts opening a file as reading 4 MB, so that it would plan a task
    for every few files.  Here there are as many tasks as after a shuffle, and
    more if the table is so large that they would read over TASK_SIZE each.
    """
    size = int(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    shuffled = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored.coalesce(max(shuffled, size // TASK_SIZE))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fails if it already exists."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def new_version_name() -> str:
    """Sortable by creation time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, root: str,
                    write: Callable[[str], None]) -> str:
    """Run ``write(folder)`` into a new version folder, then publish it.

    Returns the folder of the published version.
    """
    name = new_version_name()
    folder = f"{root.rstrip('/')}/{VERSIONS}/{name}"
    write(folder)
    touch(spark, f"{root.rstrip('/')}/{PUBLISHED}/{name}")
    return folder


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None."""
    names = list_names(spark, f"{root.rstrip('/')}/{PUBLISHED}")
    if not names:
        return None
    return f"{root.rstrip('/')}/{VERSIONS}/{names[-1]}"


def write_attempt(root: str, write: Callable[[str], None]) -> str:
    """Write one attempt of a stage output into a fresh folder under ``root``."""
    folder = f"{root.rstrip('/')}/attempt-{new_version_name()}"
    write(folder)
    return folder


def complete_attempt(spark: SparkSession, root: str) -> str | None:
    """The first complete attempt under ``root`` (one holding ``_SUCCESS``)."""
    for name in list_names(spark, root):
        folder = f"{root.rstrip('/')}/{name}"
        if name.startswith("attempt-") and exists(spark, f"{folder}/{SUCCESS_MARKER}"):
            return folder
    return None


def ensure_stage(spark: SparkSession, root: str, build: Callable[[], DataFrame],
                 write: Callable[[DataFrame, str], None]) -> tuple[str, bool]:
    """Reuse the complete output of a stage, or compute and write it.

    Returns the folder of the complete output and whether it was computed now.
    """
    done = complete_attempt(spark, root)
    if done is not None:
        return done, False
    folder = write_attempt(root, lambda target: write(build(), target))
    return folder, True
