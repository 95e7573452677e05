"""The six-step job chain with text tables between the steps.

Each step reads the text output of earlier steps and writes its own, so a
stopped chain can be resumed from stored files and each table can be
inspected:

1. word counts and the corpus total (``*`` line)     -> ``words/``
2. pair counts                                       -> ``pairs/``
3. triple counts                                     -> ``triples/``
4. triples annotated with each pair's count          -> ``pair_counts/``
5. scores of every scorable triple                   -> ``scores/``
6. distinct scored lines as the ordered listing      -> ``listing/``

Steps 5 and 6 together (:func:`rescore`) rebuild the ranked model from
stored counts without recounting the corpora.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.scoring import rounded_score
from wordcast.operators import ranking, scoring
from wordcast.operators.counts import ngram_counts, word_counts
from wordcast.operators.records import ngram_prefix, unigram_tokens
from wordcast.plans.evidence import PAIR_COUNTS_CTE
from wordcast.plans.model import model_of_folder
from wordcast.plans.model_sql import MODEL_CTE
from wordcast.session import new_work_dir
from wordcast.sources import text_tables
from wordcast.sources.corpus import CorpusTables, read_records


@dataclass(frozen=True)
class ChainFolders:
    """Where each step of the chain keeps its text table."""

    root: str

    @property
    def words(self) -> str:
        return f"{self.root}/words"

    @property
    def pairs(self) -> str:
        return f"{self.root}/pairs"

    @property
    def triples(self) -> str:
        return f"{self.root}/triples"

    @property
    def pair_counts(self) -> str:
        return f"{self.root}/pair_counts"

    @property
    def scores(self) -> str:
        return f"{self.root}/scores"

    @property
    def listing(self) -> str:
        return f"{self.root}/listing"

    @property
    def model(self) -> str:
        """The ranked model with full-precision scores, as Parquet."""
        return f"{self.root}/model"

    @property
    def exact_scores(self) -> str:
        """Full-precision scores, as Parquet."""
        return f"{self.root}/exact_scores"


def _new_chain(spark: SparkSession, name: str) -> ChainFolders:
    return ChainFolders(new_work_dir(spark, name))


def count_words_step(spark: SparkSession, gram1_path: str, out_path: str,
                     strict: bool = False) -> None:
    """Step 1: word counts and the ``*`` total line."""
    unigrams = word_counts(unigram_tokens(read_records(spark, gram1_path, 1, strict)))
    text_tables.write_unigram_table(unigrams, out_path)


def count_ngrams_step(spark: SparkSession, corpus_path: str, n: int, out_path: str,
                      strict: bool = False) -> None:
    """Steps 2 and 3: pair (n=2) or triple (n=3) counts."""
    counts = ngram_counts(ngram_prefix(read_records(spark, corpus_path, n, strict), n), n)
    text_tables.write_counts(counts, n, out_path)


def attach_pair_counts_step(spark: SparkSession, pairs_path: str, triples_path: str,
                            out_path: str) -> None:
    """Step 4: annotate every stored triple with the stored counts of its pairs."""
    pair_counts = scoring.join_pair_counts(text_tables.read_trigrams(spark, triples_path),
                                           text_tables.read_bigrams(spark, pairs_path))
    text_tables.write_pair_counts(pair_counts, out_path)


def stored_scores(spark: SparkSession, words_path: str, triples_path: str,
                  pair_counts_path: str) -> DataFrame:
    """Scores ``(w1, w2, w3, prob)`` from the stored word, triple and pair-count tables."""
    unigrams, c0 = text_tables.read_unigram_table(spark, words_path)
    trigrams = text_tables.read_trigrams(spark, triples_path)
    pair_counts = text_tables.read_pair_counts(spark, pair_counts_path)
    evidence = scoring.staged_evidence(trigrams, pair_counts, unigrams, c0)
    return scoring.score_trigrams(evidence)


def score_step(spark: SparkSession, chain: ChainFolders) -> DataFrame:
    """Step 5: score from stored files and write the score table.

    The scores are computed once and stored at full precision; the text
    table and the returned rows are both read from that copy.
    """
    stored_scores(spark, chain.words, chain.triples, chain.pair_counts) \
        .write.mode("errorifexists").parquet(chain.exact_scores)
    scores = spark.read.schema(schemas.SCORES).parquet(chain.exact_scores)
    text_tables.write_scores(scores, chain.scores)
    return scores


def listing_order() -> list:
    """Listing order of step 6: context, six-decimal score descending, w3."""
    return [F.col("w1").asc(), F.col("w2").asc(), rounded_score(F.col("prob")).desc(),
            F.col("w3").asc()]


def sort_step(spark: SparkSession, scores_path: str, out_path: str,
              single_file: bool = True) -> None:
    """Step 6: keep each distinct scored line once and write the ordered listing."""
    distinct = ranking.distinct_scores(text_tables.read_score_text(spark, scores_path))
    text_tables.write_listing(distinct, listing_order(), out_path, single_file=single_file)


def count_steps(spark: SparkSession, tables: CorpusTables, chain: ChainFolders,
                strict: bool = False) -> None:
    """Steps 1 to 4."""
    count_words_step(spark, tables.gram1, chain.words, strict)
    count_ngrams_step(spark, tables.gram2, 2, chain.pairs, strict)
    count_ngrams_step(spark, tables.gram3, 3, chain.triples, strict)
    attach_pair_counts_step(spark, chain.pairs, chain.triples, chain.pair_counts)


def rescore(spark: SparkSession, chain: ChainFolders, single_file: bool = True) -> DataFrame:
    """Steps 5 and 6 from stored tables; returns the ranked model
    ``(w1, w2, w3, prob, rank)`` and writes the listing."""
    scores = stored_scores(spark, chain.words, chain.triples, chain.pair_counts)
    ranking.rank_next_words(scores).select("w1", "w2", "w3", "prob", "rank") \
        .write.mode("errorifexists").parquet(chain.model)
    model = spark.read.schema(schemas.MODEL).parquet(chain.model)
    text_tables.write_listing(model, listing_order(), chain.listing, single_file=single_file)
    return model


# ---------------------------------------------------------------------------
# Queries over a folder of corpora.  Each runs the steps it needs into a fresh
# folder under the checkpoint root and returns its table as read back.
# ---------------------------------------------------------------------------

def count_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1 output read back: ``(w, cnt)`` including the ``*`` total line."""
    chain = _new_chain(spark, "count-words")
    count_words_step(spark, CorpusTables.in_folder(folder).gram1, chain.words)
    return text_tables.read_unigram_lines(spark, chain.words).select("w", "cnt")


def count_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    chain = _new_chain(spark, "count-pairs")
    count_ngrams_step(spark, CorpusTables.in_folder(folder).gram2, 2, chain.pairs)
    return text_tables.read_bigrams(spark, chain.pairs)


def count_triples_job(spark: SparkSession, folder: str) -> DataFrame:
    chain = _new_chain(spark, "count-triples")
    count_ngrams_step(spark, CorpusTables.in_folder(folder).gram3, 3, chain.triples)
    return text_tables.read_trigrams(spark, chain.triples)


def attach_pair_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = CorpusTables.in_folder(folder)
    chain = _new_chain(spark, "attach-pair-counts")
    count_ngrams_step(spark, tables.gram2, 2, chain.pairs)
    count_ngrams_step(spark, tables.gram3, 3, chain.triples)
    attach_pair_counts_step(spark, chain.pairs, chain.triples, chain.pair_counts)
    return text_tables.read_pair_counts(spark, chain.pair_counts)


def score_trigrams_job(spark: SparkSession, folder: str) -> DataFrame:
    chain = _new_chain(spark, "score-trigrams")
    count_steps(spark, CorpusTables.in_folder(folder), chain)
    return score_step(spark, chain)


def sort_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Step 6 output read back: ``(pos, line)`` of the single listing file."""
    chain = _new_chain(spark, "sort-model")
    count_steps(spark, CorpusTables.in_folder(folder), chain)
    score_step(spark, chain)
    sort_step(spark, chain.scores, chain.listing, single_file=True)
    return text_tables.read_listing(spark, chain.listing)


def rescore_from_stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    chain = _new_chain(spark, "rescore")
    count_steps(spark, CorpusTables.in_folder(folder), chain)
    return rescore(spark, chain)


def write_model_listing(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """The ranked model written as the listing, read back in file order."""
    out = new_work_dir(spark, "model-listing")
    order = [F.col("w1").asc(), F.col("w2").asc(), F.col("rank").asc()]
    text_tables.write_listing(model_of_folder(spark, folder), order, out, single_file)
    return text_tables.read_listing(spark, out)


def count_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Pair and triple counts written to one folder and read back by word count."""
    tables = CorpusTables.in_folder(folder)
    chain = _new_chain(spark, "count-text")
    count_ngrams_step(spark, tables.gram2, 2, f"{chain.root}/counts/pairs")
    count_ngrams_step(spark, tables.gram3, 3, f"{chain.root}/counts/triples")
    return text_tables.read_counts(spark, [f"{chain.root}/counts/pairs",
                                           f"{chain.root}/counts/triples"])


def unigram_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    chain = _new_chain(spark, "unigram-text")
    count_words_step(spark, CorpusTables.in_folder(folder).gram1, chain.words)
    return text_tables.read_unigram_lines(spark, chain.words)


def pair_counts_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return attach_pair_counts_job(spark, folder)


def scores_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    chain = _new_chain(spark, "scores-text")
    count_steps(spark, CorpusTables.in_folder(folder), chain)
    score_step(spark, chain)
    return text_tables.read_scores(spark, chain.scores)


WORD_TABLE_SQL = f"""WITH {MODEL_CTE}
SELECT w, cnt FROM unigrams UNION ALL SELECT '*' AS w, c0 AS cnt FROM total"""

COUNT_WORDS_JOB_SQL = WORD_TABLE_SQL

UNIGRAM_TEXT_ROUND_TRIP_SQL = f"""WITH {MODEL_CTE}
SELECT w, cnt, false AS is_total FROM unigrams
UNION ALL SELECT '*' AS w, c0 AS cnt, true AS is_total FROM total"""

COUNT_PAIRS_JOB_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, cnt FROM bigrams"

COUNT_TRIPLES_JOB_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, cnt FROM trigrams"

COUNT_TEXT_ROUND_TRIP_SQL = f"""WITH {MODEL_CTE}
SELECT 2 AS n, w1, w2, CAST(NULL AS VARCHAR) AS w3, cnt FROM bigrams
UNION ALL SELECT 3 AS n, w1, w2, w3, cnt FROM trigrams"""

ATTACH_PAIR_COUNTS_JOB_SQL = (f"WITH {MODEL_CTE}, {PAIR_COUNTS_CTE} "
                              "SELECT w1, w2, w3, role, p1, p2, pair_cnt FROM pair_counts")

PAIR_COUNTS_TEXT_ROUND_TRIP_SQL = ATTACH_PAIR_COUNTS_JOB_SQL

SCORE_TRIGRAMS_JOB_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob FROM scores"

SCORES_TEXT_ROUND_TRIP_SQL = (f"WITH {MODEL_CTE} "
                              "SELECT w1, w2, w3, CAST(round(prob, 6) AS DOUBLE) AS prob FROM scores")

SORT_MODEL_JOB_SQL = f"""WITH {MODEL_CTE},
lines AS (
    SELECT w1, w2, w3, round(prob, 6) AS r,
           w1 || ' ' || w2 || ' ' || w3 || ' ' || printf('%.6f', round(prob, 6)) || chr(9) AS line
    FROM scores
)
SELECT CAST(row_number() OVER (ORDER BY w1, w2, r DESC, w3) AS BIGINT) AS pos, line FROM lines"""

WRITE_MODEL_LISTING_SQL = f"""WITH {MODEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY w1, w2, rank) AS BIGINT) AS pos,
       w1 || ' ' || w2 || ' ' || w3 || ' ' || printf('%.6f', round(prob, 6)) || chr(9) AS line
FROM model"""

RESCORE_FROM_STORED_COUNTS_SQL = f"WITH {MODEL_CTE} SELECT w1, w2, w3, prob, rank FROM model"

