"""The whole batch job: from the three corpora to stored counts, the ranked
model and its listing file.

``write_model_build`` reads the corpora with their explicit schema, reports
the number of unreadable lines per corpus (logged and stored as a small
table), and runs the staged build of ``wordcast.plans.resumable``: word, pair
and triple count tables, the ranked model, and one listing file of lines
``w1 w2 w3 0.dddddd<TAB>`` ordered by context and rank.  Running it again on
the same output folder resumes instead of starting over.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wordcast.plans.model_sql import MODEL_CTE
from wordcast.plans.resumable import build_model_resumable
from wordcast.session import new_work_dir
from wordcast.sources import storage
from wordcast.sources.corpus import CorpusTables, line_check, read_corpora, read_records
from wordcast.sources.sequencefile import import_corpora

LOG = logging.getLogger("wordcast")


def write_model_build(spark: SparkSession, tables: CorpusTables, out_root: str,
                      strict: bool = False) -> DataFrame:
    """Run (or resume) the build under ``out_root``; returns the ranked model.

    A strict build of corpora with unreadable lines raises an error before any
    stage, also where an earlier build has left a model.
    """
    root = out_root.rstrip("/")
    check_folder, _ = storage.ensure_stage(
        spark, f"{root}/line_check",
        lambda: line_check(read_corpora(spark, tables), tables.line_counts),
        lambda df, folder: df.coalesce(1).write.parquet(folder))
    for row in spark.read.parquet(check_folder).orderBy("n").collect():
        LOG.info("corpus %d: %d lines, %d skipped as unreadable", row.n, row.lines, row.bad)
        if strict and row.bad:
            # Reading strictly fails with an error that names the line's key.
            read_records(spark, tables.path(row.n), row.n, strict=True).write.format(
                "noop").mode("overwrite").save()
    return build_model_resumable(spark, tables, root, strict=strict)


def build_next_word_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and list the model of the corpora in ``folder``."""
    return write_model_build(spark, CorpusTables.in_folder(folder),
                             new_work_dir(spark, "model-build"))


def build_model_from_delivered(spark: SparkSession, paths: list[str], out_root: str,
                               kind: str = "sequence", strict: bool = False) -> DataFrame:
    """The whole build on corpora as delivered: sequence files or text, for n = 1, 2, 3."""
    tables = import_corpora(spark, paths, kind, f"{out_root.rstrip('/')}/corpora")
    return write_model_build(spark, tables, out_root, strict)


BUILD_NEXT_WORD_MODEL_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob, rank FROM model"
