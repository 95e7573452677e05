"""A model build that can be stopped at any point and started again.

The build runs as stages, each writing its output under ``root/<stage>/``:

=========  ==========================================  ===================
stage      output                                      reads
=========  ==========================================  ===================
words      word counts ``(w, cnt)``                    gram1 corpus
pairs      pair counts ``(w1, w2, cnt)``               gram2 corpus
triples    triple counts ``(w1, w2, w3, cnt)``         gram3 corpus
model      ranked model ``(w1, w2, w3, prob, rank)``   the three outputs
listing    the text listing, one file                  model output
=========  ==========================================  ===================

A stage output counts as complete only when Spark's job commit has written
``_SUCCESS`` into it (see ``wordcast.sources.storage``).  On a restart with
the same root, complete stages are reused and not recomputed; a stage that
was interrupted, even in the middle of writing, is recomputed into a fresh
attempt folder, and its partial attempt is never read.  The final model is
therefore the same however often and wherever the build was stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.operators.counts import ngram_counts, word_counts
from wordcast.operators.records import ngram_prefix, unigram_tokens
from wordcast.plans.model import CountTables, next_word_model
from wordcast.plans.model_sql import MODEL_CTE
from wordcast.sources import storage, text_tables
from wordcast.sources.corpus import CorpusTables, read_records

STAGES = ("words", "pairs", "triples", "model", "listing")


def _parquet_writer(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(folder)


def build_model_resumable(spark: SparkSession, tables: CorpusTables, root: str,
                          strict: bool = False,
                          on_stage_done: Callable[[str, str, bool], None] | None = None
                          ) -> DataFrame:
    """Run (or resume) the staged build under ``root``; returns the model.

    ``on_stage_done(stage, folder, computed)`` is called after each stage with
    the folder of its complete output and whether it was computed in this run
    (False when a complete output was reused).
    """
    root = root.rstrip("/")
    outputs: dict[str, str] = {}

    def run(stage: str, build: Callable[[], DataFrame],
            write: Callable[[DataFrame, str], None] = _parquet_writer) -> None:
        folder, computed = storage.ensure_stage(spark, f"{root}/{stage}", build, write)
        outputs[stage] = folder
        if on_stage_done is not None:
            on_stage_done(stage, folder, computed)

    def read(stage: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(outputs[stage])

    run("words", lambda: word_counts(unigram_tokens(read_records(spark, tables.gram1, 1, strict))))
    run("pairs", lambda: ngram_counts(ngram_prefix(read_records(spark, tables.gram2, 2, strict),
                                                   2), 2))
    run("triples", lambda: ngram_counts(ngram_prefix(read_records(spark, tables.gram3, 3, strict),
                                                     3), 3))
    run("model", lambda: next_word_model(CountTables(read("words", schemas.UNIGRAMS),
                                                     read("pairs", schemas.BIGRAMS),
                                                     read("triples", schemas.TRIGRAMS))))
    order = [F.col("w1").asc(), F.col("w2").asc(), F.col("rank").asc()]
    run("listing", lambda: read("model", schemas.MODEL),
        lambda df, folder: text_tables.write_listing(df, order, folder, single_file=True))
    return read("model", schemas.MODEL)


def stage_folders(spark: SparkSession, root: str) -> dict[str, str | None]:
    """The complete output folder of each stage under ``root`` (None if missing)."""
    return {stage: storage.complete_attempt(spark, f"{root.rstrip('/')}/{stage}")
            for stage in STAGES}


RESUME_MODEL_BUILD_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob, rank FROM model"
