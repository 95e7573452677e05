"""Queries that read the corpora into records and count words, pairs and triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators import counts as count_ops
from wordcast.operators import records as record_ops
from wordcast.plans.model_sql import CORPUS_RECORDS_CTE, COUNT_TABLES_CTE
from wordcast.session import new_work_dir
from wordcast.sources import corpus
from wordcast.sources.corpus import CorpusTables


def _tables(folder: str) -> CorpusTables:
    return CorpusTables.in_folder(folder)


def _records(spark: SparkSession, folder: str, n: int) -> DataFrame:
    return corpus.read_records(spark, _tables(folder).path(n), n)


def _all_records(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.parse_lines(corpus.read_corpora(spark, _tables(folder)))


def parse_ngram_lines(spark: SparkSession, folder: str,
                      quarantine_path: str | None = None) -> DataFrame:
    """Typed records of all three corpora ``(n, key, ngram, year, match_count)``.

    Lines that cannot be read are written to a quarantine table first.
    """
    quarantine_bad_lines(spark, folder, quarantine_path)
    return _all_records(spark, folder)


def quarantine_bad_lines(spark: SparkSession, folder: str,
                         out_path: str | None = None) -> DataFrame:
    """Write every unreadable line with its reason to a quarantine table.

    Returns the quarantine table as read back from where it was written.
    """
    bad = corpus.bad_lines(corpus.read_corpora(spark, _tables(folder)))
    out_path = out_path or new_work_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path).select("n", "key", "value", "reason")


def strict_parse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and bad lines per corpus and whether the corpus passes."""
    return corpus.line_check(corpus.read_corpora(spark, _tables(folder)))


def unigram_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.unigram_tokens(_records(spark, folder, 1))


def bigram_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.ngram_prefix(_records(spark, folder, 2), 2)


def trigram_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return record_ops.ngram_prefix(_records(spark, folder, 3), 3)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_ops.word_counts(record_ops.unigram_tokens(_records(spark, folder, 1)))


def corpus_total(spark: SparkSession, folder: str) -> DataFrame:
    return count_ops.corpus_total(word_counts(spark, folder))


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_ops.bigram_counts(bigram_prefixes(spark, folder))


def trigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_ops.trigram_counts(trigram_prefixes(spark, folder))


def union_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_ops.union_counts(bigram_counts(spark, folder), trigram_counts(spark, folder))


def word_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    tokens = record_ops.unigram_tokens(_records(spark, folder, 1), keep_year=True)
    return count_ops.word_counts_by_year(tokens)


def corpus_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return count_ops.volume_by_year(_all_records(spark, folder))


def repeated_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    return count_ops.repeated_lines(corpus.read_corpora(spark, _tables(folder)))


PARSE_NGRAM_LINES_SQL = f"""WITH {CORPUS_RECORDS_CTE}
SELECT n, key, ngram, year, match_count FROM records"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {CORPUS_RECORDS_CTE}
SELECT n, key, value, reason FROM line_status WHERE reason IS NOT NULL"""

STRICT_PARSE_CHECK_SQL = f"""WITH {CORPUS_RECORDS_CTE}
SELECT n, CAST(count(*) AS BIGINT) AS lines, CAST(count(reason) AS BIGINT) AS bad,
       count(reason) = 0 AS passed
FROM line_status GROUP BY n"""

UNIGRAM_TOKENS_SQL = f"WITH {CORPUS_RECORDS_CTE} SELECT key, w, match_count FROM unigram_tokens"

BIGRAM_PREFIXES_SQL = f"WITH {CORPUS_RECORDS_CTE} SELECT key, w1, w2, match_count FROM bigram_prefixes"

TRIGRAM_PREFIXES_SQL = (f"WITH {CORPUS_RECORDS_CTE} "
                        "SELECT key, w1, w2, w3, match_count FROM trigram_prefixes")

WORD_COUNTS_SQL = f"WITH {COUNT_TABLES_CTE} SELECT w, cnt FROM unigrams"

CORPUS_TOTAL_SQL = f"WITH {COUNT_TABLES_CTE} SELECT c0 FROM total"

BIGRAM_COUNTS_SQL = f"WITH {COUNT_TABLES_CTE} SELECT w1, w2, cnt FROM bigrams"

TRIGRAM_COUNTS_SQL = f"WITH {COUNT_TABLES_CTE} SELECT w1, w2, w3, cnt FROM trigrams"

UNION_COUNTS_SQL = f"""WITH {COUNT_TABLES_CTE}
SELECT 2 AS n, w1, w2, CAST(NULL AS VARCHAR) AS w3, cnt FROM bigrams
UNION ALL SELECT 3 AS n, w1, w2, w3, cnt FROM trigrams"""

WORD_COUNTS_BY_YEAR_SQL = f"""WITH {CORPUS_RECORDS_CTE}
SELECT w, year, CAST(sum(match_count) AS BIGINT) AS cnt FROM unigram_tokens GROUP BY w, year"""

CORPUS_VOLUME_BY_YEAR_SQL = f"""WITH {CORPUS_RECORDS_CTE}
SELECT n, year, CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(match_count), 0) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT ngram) AS BIGINT) AS distinct_ngrams
FROM records GROUP BY n, year"""

REPEATED_CORPUS_LINES_SQL = f"""WITH {CORPUS_RECORDS_CTE}
SELECT n, value, CAST(count(*) AS BIGINT) AS copies, min(key) AS first_key, max(key) AS last_key
FROM corpus_lines WHERE value IS NOT NULL GROUP BY n, value HAVING count(*) >= 2"""

