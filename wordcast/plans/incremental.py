"""Merging new corpus lines into stored counts and updating the stored model.

Both stores are versioned tables (``wordcast.sources.storage``): a merge
writes a complete new version and publishes it atomically, and each version
records the ids of the batches applied so far, so applying a batch a second
time changes nothing.

* The **count store** holds word, pair and triple counts in one table
  ``(n, w1, w2, w3, cnt)``.  A merge adds the batch's counts by key (a
  union followed by one aggregation), inserting new keys.
* The **model store** keeps every scored triple with its six counts.  An
  update recomputes the evidence only for triples touched by the batch (the
  triple itself, either of its pairs, or its middle or last word changed) and
  reuses the stored counts of all other triples.  Because the corpus total
  changes with every batch, all scores are then re-derived from the counts,
  a cheap projection, and every context is re-ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordcast import schemas
from wordcast.operators import counts as count_ops
from wordcast.operators import ranking, scoring
from wordcast.operators.records import ngram_prefix, unigram_tokens
from wordcast.plans.model import CountTables
from wordcast.plans.model_sql import COUNT_TABLES_CTE, MODEL_CTE
from wordcast.sources import storage
from wordcast.sources.corpus import parse_lines

BATCHES = StructType([StructField("batch_id", StringType())])

MODEL_STORE = StructType(list(schemas.MODEL.fields) + [
    StructField(c, schemas.TRIGRAMS["cnt"].dataType) for c in ("n3", "c2", "n2", "c1", "n1")])


def batch_counts(lines_by_n: dict[int, DataFrame]) -> DataFrame:
    """Counts ``(n, w1, w2, w3, cnt)`` of a batch of raw lines per corpus."""
    recs = {n: parse_lines(lines, n) for n, lines in lines_by_n.items()}
    tables = CountTables(count_ops.word_counts(unigram_tokens(recs[1])),
                         count_ops.bigram_counts(ngram_prefix(recs[2], 2)),
                         count_ops.trigram_counts(ngram_prefix(recs[3], 3)))
    return count_ops.counts_by_length(tables.unigrams, tables.bigrams, tables.trigrams)


def _read_version(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    folder = storage.latest_version(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{table}")


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored counts ``(n, w1, w2, w3, cnt)``."""
    return _read_version(spark, root, "counts", schemas.COUNTS_BY_LENGTH)


def applied_batches(spark: SparkSession, root: str) -> set[str]:
    """Ids of the batches in the newest version (one row per applied batch)."""
    rows = _read_version(spark, root, "batches", BATCHES).collect()
    return {r.batch_id for r in rows}


def count_tables(counts: DataFrame) -> CountTables:
    return CountTables(
        counts.where(F.col("n") == 1).select(F.col("w1").alias("w"), "cnt"),
        counts.where(F.col("n") == 2).select("w1", "w2", "cnt"),
        counts.where(F.col("n") == 3).select("w1", "w2", "w3", "cnt"))


def _publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    def write(folder: str) -> None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return storage.publish_version(spark, root, write)


def _batches_with(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    old = _read_version(spark, root, "batches", BATCHES)
    return old.unionByName(spark.createDataFrame([(batch_id,)], BATCHES)).distinct()


def upsert_counts(spark: SparkSession, root: str, lines_by_n: dict[int, DataFrame],
                  batch_id: str) -> bool:
    """Merge a batch into the count store; False when the batch was applied before."""
    if batch_id in applied_batches(spark, root):
        return False
    merged = (read_counts(spark, root).unionByName(batch_counts(lines_by_n))
              .groupBy("n", "w1", "w2", "w3").agg(F.sum("cnt").cast("long").alias("cnt")))
    _publish(spark, root, {"counts": merged, "batches": _batches_with(spark, root, batch_id)})
    return True


def read_model(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored model ``(w1, w2, w3, prob, rank)``."""
    return _read_version(spark, root, "model", MODEL_STORE).select(
        "w1", "w2", "w3", "prob", "rank")


def _ranked(evidence: DataFrame) -> DataFrame:
    scored = scoring.with_score(evidence)
    return ranking.rank_next_words(scored).select(
        "w1", "w2", "w3", "prob", "rank", "n3", "c2", "n2", "c1", "n1")


def build_model_store(spark: SparkSession, count_root: str, model_root: str) -> None:
    """Score the whole count store into a new model version."""
    tables = count_tables(read_counts(spark, count_root))
    evidence = scoring.trigram_evidence(tables.trigrams, tables.bigrams, tables.unigrams,
                                        tables.c0())
    batches = _read_version(spark, count_root, "batches", BATCHES)
    _publish(spark, model_root, {"model": _ranked(evidence), "batches": batches})


def touched_triples(trigrams: DataFrame, changed: DataFrame) -> DataFrame:
    """Keys of the triples whose evidence depends on a changed count."""
    words = changed.where(F.col("n") == 1).select(F.col("w1").alias("_w"))
    pairs = changed.where(F.col("n") == 2).select(F.col("w1").alias("_a"),
                                                  F.col("w2").alias("_b"))
    triples = changed.where(F.col("n") == 3).select("w1", "w2", "w3")
    keys = trigrams.select("w1", "w2", "w3")
    by_prefix = keys.join(pairs, (F.col("w1") == F.col("_a")) & (F.col("w2") == F.col("_b")),
                          "left_semi")
    by_suffix = keys.join(pairs, (F.col("w2") == F.col("_a")) & (F.col("w3") == F.col("_b")),
                          "left_semi")
    by_middle = keys.join(words, F.col("w2") == F.col("_w"), "left_semi")
    by_last = keys.join(words, F.col("w3") == F.col("_w"), "left_semi")
    return (triples.unionByName(by_prefix).unionByName(by_suffix).unionByName(by_middle)
            .unionByName(by_last).distinct())


def update_model(spark: SparkSession, count_root: str, model_root: str,
                 lines_by_n: dict[int, DataFrame], batch_id: str) -> bool:
    """Merge a batch into the counts and upsert the stored model.

    Returns False when the model already includes the batch.
    """
    if batch_id in applied_batches(spark, model_root):
        return False
    upsert_counts(spark, count_root, lines_by_n, batch_id)
    if applied_batches(spark, count_root) - applied_batches(spark, model_root) != {batch_id}:
        # An earlier update stopped between counts and model; its triples are unknown here.
        build_model_store(spark, count_root, model_root)
        return True
    tables = count_tables(read_counts(spark, count_root))
    changed = batch_counts(lines_by_n)
    touched = touched_triples(tables.trigrams, changed)
    fresh = scoring.trigram_evidence(tables.trigrams.join(touched, ["w1", "w2", "w3"],
                                                          "left_semi"),
                                     tables.bigrams, tables.unigrams, tables.c0())
    stored = _read_version(spark, model_root, "model", MODEL_STORE)
    kept = (stored.join(touched, ["w1", "w2", "w3"], "left_anti")
            .select("w1", "w2", "w3", "n3", "c2", "n2", "c1", "n1")
            .withColumn("c0", tables.c0()))
    evidence = kept.unionByName(fresh.select(*kept.columns))
    _publish(spark, model_root, {"model": _ranked(evidence),
                                 "batches": _batches_with(spark, model_root, batch_id)})
    return True


INCREMENTAL_COUNT_UPSERT_SQL = f"""WITH {COUNT_TABLES_CTE}
SELECT 1 AS n, w AS w1, CAST(NULL AS VARCHAR) AS w2, CAST(NULL AS VARCHAR) AS w3, cnt FROM unigrams
UNION ALL SELECT 2, w1, w2, NULL, cnt FROM bigrams
UNION ALL SELECT 3, w1, w2, w3, cnt FROM trigrams"""

INCREMENTAL_MODEL_UPDATE_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob, rank FROM model"
