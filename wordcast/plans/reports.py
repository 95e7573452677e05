"""Reports on the model and its inputs: fan-out, score mass, hot contexts and
per-stage row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.operators import scoring, surroundings
from wordcast.operators.counts import corpus_total_column
from wordcast.operators.records import ngram_prefix, unigram_tokens
from wordcast.operators.usage import usage_changes
from wordcast.plans.counting import trigram_counts, word_counts_by_year
from wordcast.plans.evidence import PAIR_COUNTS_CTE
from wordcast.plans.model import CountTables, corpus_count_tables, next_word_model
from wordcast.plans.model_sql import COUNT_TABLES_CTE, MODEL_CTE
from wordcast.session import written
from wordcast.sources import corpus
from wordcast.sources.corpus import CorpusTables


def _counts(spark: SparkSession, folder: str) -> CountTables:
    return corpus_count_tables(spark, CorpusTables.in_folder(folder))


def fanout(counts: CountTables) -> DataFrame:
    """Per context: distinct next words, their occurrences, and how many score.

    A triple scores when its suffix pair exists with counts for both of its
    words (decided once per pair) and its context pair exists, so the triple
    table takes part in two joins, the last one keyed by the context that the
    grouping then reuses.
    """
    suffix_ok = scoring.suffix_evidence(counts.bigrams, counts.unigrams).select(
        "w2", "w3", F.lit(True).alias("_suffix"))
    prefix_ok = counts.bigrams.select("w1", "w2", F.lit(True).alias("_prefix"))
    flags = (counts.trigrams.join(suffix_ok, ["w2", "w3"], "left")
             .join(prefix_ok, ["w1", "w2"], "left"))
    scorable = F.col("_suffix").isNotNull() & F.col("_prefix").isNotNull()
    return (flags.groupBy("w1", "w2")
            .agg(F.count(F.lit(1)).alias("triples"),
                 F.sum("cnt").cast("long").alias("occurrences"),
                 F.count(F.when(scorable, F.lit(1))).alias("scored")))


def context_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return fanout(_counts(spark, folder))


def heaviest_contexts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` contexts with the most 3-gram occurrences."""
    trigrams = _counts(spark, folder).trigrams
    per_context = (trigrams.groupBy("w1", "w2")
                   .agg(F.sum("cnt").cast("long").alias("occurrences"),
                        F.count(F.lit(1)).alias("triples")))
    order = [F.col("occurrences").desc(), F.col("w1").asc(), F.col("w2").asc()]
    top = per_context.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "w1", "w2", "occurrences", "triples")


def context_score_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Per context: scored next words, c2, total and largest score."""
    counts = _counts(spark, folder)
    evidence = scoring.trigram_evidence(counts.trigrams, counts.bigrams, counts.unigrams,
                                        counts.c0())
    scored = scoring.with_score(evidence)
    return (scored.groupBy("w1", "w2")
            .agg(F.count(F.lit(1)).alias("next_words"), F.max("c2").alias("c2"),
                 F.sum("prob").alias("mass"), F.max("prob").alias("top_prob")))


def model_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year of the 3-gram corpus: occurrences, and how many of them the
    model scores (the triple itself) or at least knows the context of.

    Shows how far a model built on the whole corpus reaches into each period.
    """
    tables = CorpusTables.in_folder(folder)
    model = next_word_model(_counts(spark, folder))
    # Sum per year and triple before joining: raw lines of one hot context
    # collapse to one row per distinct next word and year.
    triples = (ngram_prefix(corpus.read_records(spark, tables.gram3, 3), 3, keep_year=True)
               .groupBy("year", "w1", "w2", "w3")
               .agg(F.sum("match_count").cast("long").alias("match_count")))
    scored = model.select("w1", "w2", "w3", F.lit(True).alias("_scored"))
    contexts = model.select("w1", "w2").distinct().withColumn("_known", F.lit(True))
    joined = (triples.join(scored, ["w1", "w2", "w3"], "left")
              .join(contexts, ["w1", "w2"], "left"))
    zero = F.lit(0).cast("long")
    return (joined.groupBy("year")
            .agg(F.sum("match_count").cast("long").alias("occurrences"),
                 F.coalesce(F.sum(F.when(F.col("_scored"), F.col("match_count"))), zero)
                 .cast("long").alias("scored"),
                 F.coalesce(F.sum(F.when(F.col("_known"), F.col("match_count"))), zero)
                 .cast("long").alias("known_context"))
            .withColumn("scored_share", F.when(F.col("occurrences") != 0,
                                               F.col("scored") / F.col("occurrences"))))


def word_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the 1-gram corpus that occur in several letter cases.

    One row per lower-cased form with more than one spelling: the number of
    spellings, their total count and the most frequent spelling (ties by
    text), to judge whether folding case would merge much evidence.
    """
    words = _counts(spark, folder).unigrams.withColumn("folded", F.lower("w"))
    return (words.groupBy("folded")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.sum("cnt").cast("long").alias("cnt"),
                 F.max_by("w", F.struct(F.col("cnt"), F.col("w"))).alias("top_spelling"))
            .where(F.col("spellings") > 1))


def _row_count(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def _counted(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """A stored count table that also keeps how many rows went into each count."""
    return written(rows.groupBy(*keys).agg(F.sum("match_count").cast("long").alias("cnt"),
                                           F.count(F.lit(1)).alias("rows")), name)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering, emitted by and leaving each stage of the model build.

    The build runs once, each stage writing its table, and the figures are read
    from these tables.  So they are right also where a lost executor made tasks
    run twice, which counters kept by the tasks themselves are not.
    """
    tables = CorpusTables.in_folder(folder)
    lines = {n: corpus.read_corpus_lines(spark, tables.path(n)) for n in (1, 2, 3)}
    records = {n: corpus.parse_lines(lines[n], n) for n in (1, 2, 3)}
    words = _counted(unigram_tokens(records[1]), ["w"], "words")
    pairs = _counted(ngram_prefix(records[2], 2), ["w1", "w2"], "pairs")
    triples = _counted(ngram_prefix(records[3], 3), ["w1", "w2", "w3"], "triples")
    pair_rows = written(scoring.join_pair_counts(triples, pairs), "pair-counts")
    score_rows = scoring.score_trigrams(scoring.staged_evidence(
        triples.drop("rows"), pair_rows, words.drop("rows"), corpus_total_column(words)))

    emitted = [table.agg(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
               for table in (words, pairs, triples)]
    n_lines = [_row_count(lines[n]) for n in (1, 2, 3)]
    n_words, n_pairs, n_triples, n_pair_rows, n_scores = map(
        _row_count, (words, pairs, triples, pair_rows, score_rows))
    stages = [
        ("words", n_lines[0], emitted[0], n_words + 1),
        ("pairs", n_lines[1], emitted[1], n_pairs),
        ("triples", n_lines[2], emitted[2], n_triples),
        ("pair_counts", n_pairs + n_triples, n_pairs + 2 * n_triples, n_pair_rows),
        ("scores", n_triples + n_pair_rows, n_triples + n_pair_rows, n_scores),
        ("model", n_scores, n_scores, n_scores),
    ]
    rows = [F.struct(F.lit(name).alias("stage"), rows_in.cast("long").alias("rows_in"),
                     rows_emitted.cast("long").alias("rows_emitted"),
                     out.cast("long").alias("rows_out"))
            for name, rows_in, rows_emitted, out in stages]
    return spark.range(1).select(F.inline(F.array(*rows)))


def usage_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """The years in which a word's share of all text shifts, with its rate before and after."""
    return usage_changes(word_counts_by_year(spark, folder))


def words_used_alike(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of words with much the same neighbours, such as synonyms and spelling variants."""
    return surroundings.words_used_alike(trigram_counts(spark, folder))


CONTEXT_FANOUT_SQL = f"""WITH {COUNT_TABLES_CTE},
scorable AS (
    SELECT t.w1, t.w2, t.w3 FROM trigrams t
    JOIN bigrams p ON p.w1 = t.w1 AND p.w2 = t.w2
    JOIN bigrams s ON s.w1 = t.w2 AND s.w2 = t.w3
    JOIN unigrams u2 ON u2.w = t.w2 JOIN unigrams u3 ON u3.w = t.w3
)
SELECT t.w1, t.w2, CAST(count(*) AS BIGINT) AS triples, CAST(sum(t.cnt) AS BIGINT) AS occurrences,
       CAST(count(s.w3) AS BIGINT) AS scored
FROM trigrams t LEFT JOIN scorable s ON s.w1 = t.w1 AND s.w2 = t.w2 AND s.w3 = t.w3
GROUP BY t.w1, t.w2"""

HEAVIEST_CONTEXTS_SQL = f"""WITH {COUNT_TABLES_CTE},
per_context AS (
    SELECT w1, w2, CAST(sum(cnt) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS triples
    FROM trigrams GROUP BY w1, w2
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, w1, w2) AS INTEGER) AS rank,
       w1, w2, occurrences, triples
FROM per_context ORDER BY occurrences DESC, w1, w2 LIMIT 10"""

CONTEXT_SCORE_MASS_SQL = f"""WITH {MODEL_CTE}
SELECT m.w1, m.w2, CAST(count(*) AS BIGINT) AS next_words, max(b.cnt) AS c2,
       sum(m.prob) AS mass, max(m.prob) AS top_prob
FROM model m JOIN bigrams b ON b.w1 = m.w1 AND b.w2 = m.w2
GROUP BY m.w1, m.w2"""

STAGE_ROW_COUNTS_SQL = f"""WITH {MODEL_CTE}, {PAIR_COUNTS_CTE},
n AS (
    SELECT (SELECT count(*) FROM gram1_lines) AS l1,
           (SELECT count(*) FROM gram2_lines) AS l2,
           (SELECT count(*) FROM gram3_lines) AS l3,
           (SELECT count(*) FROM unigram_tokens) AS e1,
           (SELECT count(*) FROM bigram_prefixes) AS e2,
           (SELECT count(*) FROM trigram_prefixes) AS e3,
           (SELECT count(*) FROM unigrams) AS o1,
           (SELECT count(*) FROM bigrams) AS o2,
           (SELECT count(*) FROM trigrams) AS o3,
           (SELECT count(*) FROM pair_counts) AS pc,
           (SELECT count(*) FROM scores) AS sc
)
SELECT stage, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_emitted AS BIGINT) AS rows_emitted,
       CAST(rows_out AS BIGINT) AS rows_out
FROM (
    SELECT 'words' AS stage, l1 AS rows_in, e1 AS rows_emitted, o1 + 1 AS rows_out FROM n
    UNION ALL SELECT 'pairs', l2, e2, o2 FROM n
    UNION ALL SELECT 'triples', l3, e3, o3 FROM n
    UNION ALL SELECT 'pair_counts', o2 + o3, o2 + 2 * o3, pc FROM n
    UNION ALL SELECT 'scores', o3 + pc, o3 + pc, sc FROM n
    UNION ALL SELECT 'model', sc, sc, sc FROM n
)"""

MODEL_COVERAGE_BY_YEAR_SQL = f"""WITH {MODEL_CTE},
contexts AS (SELECT DISTINCT w1, w2 FROM model),
joined AS (
    SELECT p.year, p.match_count,
           EXISTS (SELECT 1 FROM model m WHERE m.w1 = p.w1 AND m.w2 = p.w2 AND m.w3 = p.w3)
               AS scored,
           EXISTS (SELECT 1 FROM contexts c WHERE c.w1 = p.w1 AND c.w2 = p.w2) AS known
    FROM trigram_prefixes p
)
SELECT year, CAST(sum(match_count) AS BIGINT) AS occurrences,
       CAST(coalesce(sum(CASE WHEN scored THEN match_count END), 0) AS BIGINT) AS scored,
       CAST(coalesce(sum(CASE WHEN known THEN match_count END), 0) AS BIGINT) AS known_context,
       CASE WHEN sum(match_count) <> 0
            THEN coalesce(sum(CASE WHEN scored THEN match_count END), 0) / sum(match_count)
       END AS scored_share
FROM joined GROUP BY year"""

WORD_CASE_VARIANTS_SQL = f"""WITH {COUNT_TABLES_CTE}
SELECT lower(w) AS folded, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(cnt) AS BIGINT) AS cnt,
       arg_max(w, (cnt, w)) AS top_spelling
FROM unigrams GROUP BY lower(w) HAVING count(*) > 1"""
