"""Lookup queries: the top next words for client request phrases."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wordcast import schemas
from wordcast.operators import compact, ranking
from wordcast.operators import requests as request_ops
from wordcast.operators.corrections import corrected_contexts
from wordcast.operators.counts import corpus_total_column
from wordcast.operators.fallback import best_next_words
from wordcast.plans.model import corpus_count_tables, model_of_folder, next_word_model
from wordcast.plans.model_sql import COUNT_TABLES_CTE, MODEL_CTE
from wordcast.session import new_work_dir, written
from wordcast.sources import storage
from wordcast.sources.corpus import CorpusTables

LOG = logging.getLogger("wordcast")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CONTEXT_REQUESTS).parquet(path)


def _requests_and_model(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The requests, and the model of the contexts that they ask for.

    A context's scores and ranks need its own triples only, so other triples
    are left out before they are scored; pair and word counts stay whole.
    """
    tables = CorpusTables.in_folder(folder)
    requests = read_requests(spark, tables.requests)
    counts = corpus_count_tables(spark, tables)
    asked = request_ops.requested_contexts(requests)
    counts.trigrams = counts.trigrams.join(asked, ["w1", "w2"], "left_semi")
    return requests, next_word_model(counts)


def answer_context_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The five most likely next words for every request phrase."""
    requests, model = _requests_and_model(spark, folder)
    return request_ops.answer_requests(requests, ranking.top_next_words(model, 5))


def predict_next(spark: SparkSession, folder: str) -> DataFrame:
    """The five most likely next words of every distinct requested context."""
    _, model = _requests_and_model(spark, folder)
    return ranking.top_next_words(model, 5)


def answer_every_request(spark: SparkSession, folder: str) -> DataFrame:
    """Five next words for every two-word request, also where its context was never seen."""
    tables = CorpusTables.in_folder(folder)
    requests = read_requests(spark, tables.requests)
    counts = corpus_count_tables(spark, tables)
    # Read by many joins each.
    unigrams, bigrams = written(counts.unigrams, "words"), written(counts.bigrams, "pairs")
    best = best_next_words(request_ops.requested_contexts(requests), counts.trigrams, bigrams,
                           unigrams, corpus_total_column(unigrams))
    return request_ops.answer_requests(requests, best)


def correct_request_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Answers from the nearest known context for requests that the model does not know."""
    tables = CorpusTables.in_folder(folder)
    requests = read_requests(spark, tables.requests)
    counts = corpus_count_tables(spark, tables)
    counts.bigrams = written(counts.bigrams, "pairs")
    top = written(ranking.top_next_words(next_word_model(counts), 5), "top-next-words")
    known = top.where("rank = 1").select("w1", "w2")
    unknown = request_ops.requested_contexts(requests).join(known, ["w1", "w2"], "left_anti")
    corrections = corrected_contexts(unknown, counts.bigrams.join(known, ["w1", "w2"], "left_semi"))
    answers = corrections.join(top.withColumnsRenamed({"w1": "k1", "w2": "k2"}), ["k1", "k2"])
    asked = request_ops.tokenised_requests(requests).select("request_id", "w1", "w2")
    return asked.join(answers, ["w1", "w2"]).select(
        "request_id", "rank", "w1", "w2", "k1", "k2", "w3", "prob")


def complete_typed_letters(spark: SparkSession, folder: str) -> DataFrame:
    """The five likeliest next words for every context and first letters of a next word."""
    return ranking.completions(model_of_folder(spark, folder), 5)


def publish_compact_model(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the five best next words of every context as small files below ``out/model``.

    Their size in bytes is logged and stored in ``out/report``.  Returns what
    the files answer for every context of the model and every requested one.
    """
    tables = CorpusTables.in_folder(folder)
    top = written(ranking.top_next_words(model_of_folder(spark, folder), 5), "top-next-words")
    compact.write_compact(top, f"{out}/model")
    size = storage.size_in_bytes(spark, f"{out}/model")
    LOG.info("compact model: %d bytes", size)
    spark.range(size, size + 1, numPartitions=1).toDF("bytes").write.parquet(f"{out}/report")
    asked = request_ops.requested_contexts(read_requests(spark, tables.requests))
    return compact.look_up(spark, f"{out}/model", top.select("w1", "w2").union(asked))


def compact_lookup_model(spark: SparkSession, folder: str) -> DataFrame:
    """Next words as a phone would look them up, from files of a few bytes per suggestion."""
    return publish_compact_model(spark, folder, new_work_dir(spark, "compact-model"))


def requests_without_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Unanswered requests counted by reason."""
    return request_ops.unanswered_requests(*_requests_and_model(spark, folder))


def context_requests_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Request volume and the share of unanswered requests per hour."""
    return request_ops.requests_by_hour(*_requests_and_model(spark, folder))


REQUEST_TOKENS_CTE = r"""
request_tokens AS (
    SELECT request_id, phrase, regexp_extract_all(phrase, '[^ \t\r\n]+') AS t
    FROM context_requests
),
requests AS (
    SELECT request_id,
           CASE WHEN phrase IS NULL THEN 'null'
                WHEN len(t) = 0 THEN 'blank'
                WHEN len(t) = 1 THEN 'one_word'
                WHEN len(t) >= 3 THEN 'too_many_words' END AS problem,
           CASE WHEN len(t) = 2 THEN t[1] END AS w1,
           CASE WHEN len(t) = 2 THEN t[2] END AS w2
    FROM request_tokens
)
"""

ANSWER_CONTEXT_REQUESTS_SQL = f"""WITH {MODEL_CTE}, {REQUEST_TOKENS_CTE}
SELECT r.request_id, m.rank, m.w1, m.w2, m.w3, m.prob
FROM requests r JOIN model m ON m.w1 = r.w1 AND m.w2 = r.w2
WHERE r.problem IS NULL AND m.rank <= 5"""

PREDICT_NEXT_SQL = f"""WITH {MODEL_CTE}, {REQUEST_TOKENS_CTE}
SELECT m.w1, m.w2, m.rank, m.w3, m.prob FROM model m
WHERE m.rank <= 5
  AND EXISTS (SELECT 1 FROM requests r WHERE r.problem IS NULL AND r.w1 = m.w1 AND r.w2 = m.w2)"""

# Every word is scored for every context.
ANSWER_EVERY_REQUEST_SQL = f"""WITH {COUNT_TABLES_CTE}, {REQUEST_TOKENS_CTE},
asked AS (SELECT DISTINCT w1, w2 FROM requests WHERE problem IS NULL),
counts AS (
    SELECT a.w1, a.w2, u.w AS w3, coalesce(t.cnt, 0) AS n3, coalesce(s.cnt, 0) AS n2, u.cnt AS n1,
           p.cnt AS c2, m.cnt AS c1, total.c0
    FROM asked a CROSS JOIN unigrams u CROSS JOIN total
    LEFT JOIN trigrams t ON t.w1 = a.w1 AND t.w2 = a.w2 AND t.w3 = u.w
    LEFT JOIN bigrams p ON p.w1 = a.w1 AND p.w2 = a.w2
    LEFT JOIN bigrams s ON s.w1 = a.w2 AND s.w2 = u.w
    LEFT JOIN unigrams m ON m.w = a.w2),
weights AS (SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2,
                   (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3 FROM counts),
scores AS (
    SELECT w1, w2, w3, k3 * coalesce(n3 / nullif(c2, 0), 0)
           + (1 - k3) * k2 * coalesce(n2 / nullif(c1, 0), 0)
           + (1 - k3) * (1 - k2) * coalesce(n1 / nullif(c0, 0), 0) AS prob FROM weights),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY round(prob, 6) DESC, w3)
                          AS INTEGER) AS rank FROM scores)
SELECT r.request_id, b.rank, b.w1, b.w2, b.w3, b.prob
FROM requests r JOIN ranked b ON b.w1 = r.w1 AND b.w2 = r.w2
WHERE r.problem IS NULL AND b.rank <= 5"""

# Every unknown context is compared with every known one that shares a word with it.
CORRECT_REQUEST_PHRASES_SQL = f"""WITH {MODEL_CTE}, {REQUEST_TOKENS_CTE},
known AS (SELECT w1 AS k1, w2 AS k2, b.cnt FROM model JOIN bigrams b USING (w1, w2) WHERE rank = 1),
unknown AS (SELECT DISTINCT w1, w2 FROM requests r WHERE problem IS NULL
            AND NOT EXISTS (SELECT 1 FROM known WHERE k1 = w1 AND k2 = w2)),
pairs AS (
    SELECT *, lower(w1) AS a, lower(k1) AS b FROM unknown JOIN known ON lower(w2) = lower(k2)
    UNION ALL
    SELECT *, lower(w2) AS a, lower(k2) AS b FROM unknown JOIN known ON lower(w1) = lower(k1)),
near AS (
    SELECT *, a <> b AS edited FROM pairs
    WHERE a = b OR len(list_filter(range(1, 1 + greatest(length(a), length(b))), lambda i:
        CASE length(a) - length(b)
            WHEN 0 THEN substr(a, 1, i - 1) || substr(a, i + 1) = substr(b, 1, i - 1) || substr(b, i + 1)
            WHEN 1 THEN substr(a, 1, i - 1) || substr(a, i + 1) = b
            WHEN -1 THEN a = substr(b, 1, i - 1) || substr(b, i + 1)
            ELSE false END)) > 0),
best AS (SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY edited, cnt DESC, k1, k2) AS n
         FROM near)
SELECT r.request_id, m.rank, r.w1, r.w2, c.k1, c.k2, m.w3, m.prob
FROM requests r JOIN best c ON c.w1 = r.w1 AND c.w2 = r.w2 AND c.n = 1
JOIN model m ON m.w1 = c.k1 AND m.w2 = c.k2 AND m.rank <= 5"""

COMPLETE_TYPED_LETTERS_SQL = f"""WITH {MODEL_CTE},
typed AS (SELECT w1, w2, w3, prob, substr(w3, 1, unnest(range(1, length(w3) + 1))) AS typed FROM model),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY w1, w2, typed ORDER BY round(prob, 6) DESC, w3)
                          AS INTEGER) AS rank FROM typed)
SELECT w1, w2, typed, rank, w3, prob FROM ranked WHERE rank <= 5"""

REQUESTS_WITHOUT_ANSWER_SQL = f"""WITH {MODEL_CTE}, {REQUEST_TOKENS_CTE},
reasons AS (
    SELECT coalesce(r.problem,
                    CASE WHEN NOT EXISTS (SELECT 1 FROM model m
                                          WHERE m.w1 = r.w1 AND m.w2 = r.w2)
                         THEN 'unseen' END) AS reason
    FROM requests r
)
SELECT reason, CAST(count(*) AS BIGINT) AS requests FROM reasons
WHERE reason IS NOT NULL GROUP BY reason"""

CONTEXT_REQUESTS_BY_HOUR_SQL = f"""WITH {MODEL_CTE}, {REQUEST_TOKENS_CTE},
flags AS (
    SELECT make_timestamp(epoch_us(c.requested_at) - epoch_us(c.requested_at) % 3600000000) AS hour,
           r.problem IS NOT NULL OR NOT EXISTS (
               SELECT 1 FROM model m WHERE m.w1 = r.w1 AND m.w2 = r.w2) AS unanswered
    FROM requests r JOIN context_requests c USING (request_id)
)
SELECT hour, count(*) AS requests, CAST(sum(unanswered::INTEGER) AS BIGINT) AS unanswered,
       sum(unanswered::INTEGER) / count(*) AS unanswered_share
FROM flags GROUP BY hour"""
