"""Held-out evaluation queries: top-5 accuracy, log-likelihood of model
variants, and interpolation weights fitted to later or left-out years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from wordcast.operators import evaluation, mixture, ranking, scoring
from wordcast.operators.counts import trigram_counts
from wordcast.operators.records import ngram_prefix
from wordcast.plans.model import CountTables, build_count_tables, next_word_model
from wordcast.plans.model_sql import MODEL_FROM_COUNTS_CTE, CORPUS_RECORDS_CTE
from wordcast.session import new_work_dir
from wordcast.sources.corpus import CorpusTables, read_records


def _split(spark: SparkSession, folder: str,
           split_year: int = evaluation.DEFAULT_SPLIT_YEAR) -> tuple[CountTables, DataFrame]:
    """Training counts (years before the split) and test triple counts (later)."""
    tables = CorpusTables.in_folder(folder)
    recs = {n: read_records(spark, tables.path(n), n) for n in (1, 2, 3)}
    train = build_count_tables(*[evaluation.train_records(recs[n], split_year) for n in (1, 2, 3)])
    test = trigram_counts(ngram_prefix(evaluation.test_records(recs[3], split_year), 3))
    return train, test


def heldout_top5_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often a later year's triple has its w3 among the top five of the model
    trained on earlier years."""
    train, test = _split(spark, folder)
    return evaluation.top_k_accuracy(test, next_word_model(train), 5)


def heldout_covered_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Top-five accuracy on later years where the trained model knows the context."""
    train, test = _split(spark, folder)
    return evaluation.covered_accuracy(test, next_word_model(train), 5)


def heldout_log_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood and perplexity of later years' triples under model variants
    trained on earlier years."""
    train, test = _split(spark, folder)
    return evaluation.log_likelihood(evaluation.heldout_evidence(test, train)).select(
        "variant", "test_occurrences", "scored_occurrences", "log_likelihood", "perplexity")


FITTED_WEIGHTS = StructType([
    StructField("bucket", IntegerType()), StructField("c2_from", LongType()),
    StructField("c2_to", LongType()), StructField("occurrences", LongType()),
    StructField("l3", DoubleType()), StructField("l2", DoubleType()),
    StructField("l1", DoubleType()), StructField("iterations", IntegerType()),
    StructField("log_likelihood", DoubleType()),
    StructField("converged", BooleanType()),
])


def fit_interpolation_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Best interpolation weights per context-count bucket on later years."""
    train, test = _split(spark, folder)
    estimates = evaluation.with_estimates(evaluation.heldout_evidence(test, train))
    usable = estimates.where("p1 > 0 and cnt > 0").select(
        evaluation.context_bucket(F.col("c2")).alias("bucket"), "cnt", "p3", "p2", "p1")
    fits = mixture.fit_weights(_stored(usable, "heldout-estimates"))
    rows = [(bucket, *evaluation.bucket_bounds(bucket), fit.occurrences, *fit.weights.tolist(),
             fit.rounds, fit.log_likelihood, fit.converged) for bucket, fit in sorted(fits.items())]
    return spark.createDataFrame(rows, FITTED_WEIGHTS)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that is read many times, and read it back."""
    table = new_work_dir(df.sparkSession, name)
    df.write.parquet(table)
    return df.sparkSession.read.parquet(table)


def _ranked_by_fit(counts: CountTables, weights: DataFrame) -> DataFrame:
    evidence = scoring.trigram_evidence(counts.trigrams, counts.bigrams, counts.unigrams,
                                        counts.c0())
    return ranking.rank_next_words(evaluation.fitted_scores(evidence, weights))


def fitted_model_top_words(spark: SparkSession, folder: str, out_root: str | None = None
                           ) -> DataFrame:
    """The five next words of every context under weights fitted on left-out years.

    Years that end in 0 fit the weights and those that end in 5 test them;
    the counts for both come from all other years.  ``out_root`` gets the tables
    ``weights`` (per level of context count) and ``accuracy`` (of the fitted
    and the fixed formula); the words returned use the counts of all years.
    """
    out_root = out_root or new_work_dir(spark, "fitted-model")
    tables = CorpusTables.in_folder(folder)
    records = [read_records(spark, tables.path(n), n) for n in (1, 2, 3)]
    train = build_count_tables(*[part.where("year % 5 <> 0") for part in records])
    fitting, test = [trigram_counts(ngram_prefix(records[2].where(f"year % 10 = {digit}"), 3))
                     for digit in (0, 5)]
    estimates = evaluation.with_estimates(evaluation.heldout_evidence(fitting, train))
    usable = estimates.where("c2 > 0 and cnt > 0 and p3 + p2 + p1 > 0").select(
        evaluation.count_level(F.col("c2")).alias("bucket"), "cnt", "p3", "p2", "p1")
    fits = mixture.fit_weights(_stored(usable, "fitting-estimates"))
    equal = [1 / 3] * 3
    rows = [(level, *(fits[level].weights.tolist() if level in fits else equal))
            for level in range(len(evaluation.CONTEXT_COUNT_BOUNDS) + 1)]
    spark.createDataFrame(rows, "bucket int, l3 double, l2 double, l1 double").coalesce(
        1).write.parquet(f"{out_root}/weights")
    weights = spark.read.parquet(f"{out_root}/weights")
    measured = [evaluation.top_k_accuracy(test, model, 5).withColumn("formula", F.lit(name))
                for name, model in (("fitted", _ranked_by_fit(train, weights)),
                                    ("fixed", next_word_model(train)))]
    measured[0].unionByName(measured[1]).write.parquet(f"{out_root}/accuracy")
    return ranking.top_next_words(_ranked_by_fit(build_count_tables(*records), weights), 5)


PERIODS = {"early": "year < 2000", "late": "year >= 2000"}


def fitted_weights_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Weights fitted to early and to late years, and what a common set would lose.

    In each period, years divisible by 5 fit the weights and the others give the
    counts.  ``own_log`` and ``shared_log`` are the mean logarithms of the score
    under the period's own weights and under those fitted to both periods.
    """
    tables = CorpusTables.in_folder(folder)
    records = [read_records(spark, tables.path(n), n) for n in (1, 2, 3)]
    parts = []
    for number, years in enumerate(PERIODS.values()):
        train = build_count_tables(*[part.where(f"{years} and year % 5 <> 0") for part in records])
        fitting = trigram_counts(ngram_prefix(records[2].where(f"{years} and year % 5 = 0"), 3))
        parts.append(evaluation.with_estimates(evaluation.heldout_evidence(fitting, train)).where(
            "c2 > 0 and cnt > 0").select(
            F.lit(number).alias("period"), evaluation.count_level(F.col("c2")).alias("level"), "cnt",
            *[F.greatest(name, F.lit(0.0)).alias(name) for name in mixture.ESTIMATES]))
    estimates = _stored(parts[0].unionByName(parts[1]).where("p3 + p2 + p1 > 0"),
                        "estimates-by-period")
    levels = len(evaluation.CONTEXT_COUNT_BOUNDS) + 1
    own = mixture.fit_weights(estimates.withColumn(
        "bucket", F.col("period") * levels + F.col("level")))
    shared = mixture.fit_weights(estimates.withColumnRenamed("level", "bucket"))
    shared_logs = mixture.log_likelihoods(
        estimates.withColumn("bucket", F.col("period") * levels + F.col("level")),
        {bucket: shared[bucket % levels].weights for bucket in own})
    bounds, names = (0, *evaluation.CONTEXT_COUNT_BOUNDS), list(PERIODS)
    rows = [(names[bucket // levels], bounds[bucket % levels], *fit.weights.tolist(),
             fit.occurrences, max(fit.log_likelihood, shared_logs[bucket]) / fit.occurrences,
             shared_logs[bucket] / fit.occurrences) for bucket, fit in sorted(own.items())]
    return spark.createDataFrame(rows, "period string, bucket long, a double, b double, c double, "
                                       "occurrences long, own_log double, shared_log double")


HELDOUT_SPLIT_CTE = CORPUS_RECORDS_CTE + r""",
unigrams AS (SELECT w, CAST(sum(match_count) AS BIGINT) AS cnt FROM unigram_tokens
             WHERE year < 2000 GROUP BY w),
bigrams AS (SELECT w1, w2, CAST(sum(match_count) AS BIGINT) AS cnt FROM bigram_prefixes
            WHERE year < 2000 GROUP BY w1, w2),
trigrams AS (SELECT w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS cnt FROM trigram_prefixes
             WHERE year < 2000 GROUP BY w1, w2, w3),
total AS (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS c0 FROM unigrams),
test AS (SELECT w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS t FROM trigram_prefixes
         WHERE year >= 2000 GROUP BY w1, w2, w3)
"""

HELDOUT_TOP5_ACCURACY_SQL = f"""WITH {HELDOUT_SPLIT_CTE}, {MODEL_FROM_COUNTS_CTE},
contexts AS (SELECT DISTINCT w1, w2 FROM model),
joined AS (
    SELECT t.t,
           EXISTS (SELECT 1 FROM contexts c WHERE c.w1 = t.w1 AND c.w2 = t.w2) AS known,
           EXISTS (SELECT 1 FROM model m WHERE m.w1 = t.w1 AND m.w2 = t.w2 AND m.w3 = t.w3
                   AND m.rank <= 5) AS hit
    FROM test t
)
SELECT CAST(count(*) AS BIGINT) AS test_triples,
       CAST(coalesce(sum(t), 0) AS BIGINT) AS test_occurrences,
       CAST(coalesce(sum(CASE WHEN known THEN t END), 0) AS BIGINT) AS covered,
       CAST(coalesce(sum(CASE WHEN hit THEN t END), 0) AS BIGINT) AS hits,
       CASE WHEN coalesce(sum(t), 0) <> 0
            THEN coalesce(sum(CASE WHEN hit THEN t END), 0) / sum(t) END AS accuracy
FROM joined"""

HELDOUT_COVERED_ACCURACY_SQL = f"""WITH {HELDOUT_SPLIT_CTE}, {MODEL_FROM_COUNTS_CTE},
known AS (SELECT t.*, EXISTS (SELECT 1 FROM model m WHERE m.w1 = t.w1 AND m.w2 = t.w2
                              AND m.w3 = t.w3 AND m.rank <= 5) AS hit
          FROM test t WHERE EXISTS (SELECT 1 FROM model m WHERE m.w1 = t.w1 AND m.w2 = t.w2)),
sums AS (SELECT count(*) AS covered_triples, CAST(coalesce(sum(t), 0) AS BIGINT) AS covered_occurrences,
                CAST(coalesce(sum(CASE WHEN hit THEN t END), 0) AS BIGINT) AS hits FROM known)
SELECT *, CASE WHEN covered_occurrences <> 0 THEN hits / covered_occurrences END AS accuracy
FROM sums"""
