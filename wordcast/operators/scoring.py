"""Joining the counts of a triple and scoring it.

Two equivalent routes put the six counts of a triple on one row:

* the **direct** route (:func:`trigram_evidence`) first puts the word
  counts of both words on each pair (the pair table is smaller than the
  triple table), then joins the triple counts to that table on ``(w2, w3)``
  and to the pair counts on ``(w1, w2)``.  The last join is keyed by the
  context, so the result comes out hash-partitioned by ``(w1, w2)`` and the
  ranking window after it needs no further shuffle.  Join strategies are
  left to adaptive execution, which turns a join into a broadcast hash join
  only when the measured size of a side is below the broadcast threshold.
* the **staged** route expands each triple into its two pairs
  (:func:`trigram_pairs`), joins them to pair counts (:func:`join_pair_counts`)
  and gathers the two pair counts back per triple
  (:func:`gather_pair_counts`).  It reproduces the table of the step-by-step job
  chain, where that table is stored between jobs.

C0 enters as a scalar subquery, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.scoring import interpolated_score, interpolation_weight, score_text
from wordcast.operators.counts import corpus_total_column

PREFIX = "prefix"
SUFFIX = "suffix"

EVIDENCE_COLUMNS = ("w1", "w2", "w3", "n3", "c2", "n2", "c1", "n1", "c0")


def trigram_pairs(trigrams: DataFrame) -> DataFrame:
    """Two rows per triple: its prefix pair (w1, w2) and its suffix pair (w2, w3)."""
    pairs = F.array(
        F.struct(F.lit(PREFIX).alias("role"), F.col("w1").alias("p1"), F.col("w2").alias("p2")),
        F.struct(F.lit(SUFFIX).alias("role"), F.col("w2").alias("p1"), F.col("w3").alias("p2")),
    )
    return trigrams.select("w1", "w2", "w3", "cnt", F.inline(pairs))


def join_pair_counts(trigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Every triple and role whose pair has a count, with that count.

    An inner equi-join: all triples sharing a pair get it, however many there
    are.  Output ``(w1, w2, w3, role, p1, p2, pair_cnt)``.
    """
    pair_side = bigrams.select(F.col("w1").alias("p1"), F.col("w2").alias("p2"),
                               F.col("cnt").alias("pair_cnt"))
    return (trigram_pairs(trigrams).drop("cnt")
            .join(pair_side, ["p1", "p2"], "inner")
            .select("w1", "w2", "w3", "role", "p1", "p2", "pair_cnt"))


def tag_pair_roles(rows: DataFrame) -> DataFrame:
    """Role of stored pair rows ``(w1, w2, w3, p1, p2, pair_cnt)``.

    'prefix' when (p1, p2) = (w1, w2), 'suffix' when (p1, p2) = (w2, w3).  Both
    tests are made, so a triple 'x x x' gets both roles from one pair; a row
    matching neither end is dropped.  One row per (w1, w2, w3, role).
    """
    is_prefix = (F.col("p1") == F.col("w1")) & (F.col("p2") == F.col("w2"))
    is_suffix = (F.col("p1") == F.col("w2")) & (F.col("p2") == F.col("w3"))
    roles = F.filter(F.array(F.when(is_prefix, F.lit(PREFIX)), F.when(is_suffix, F.lit(SUFFIX))),
                     lambda r: r.isNotNull())
    return (rows.select("w1", "w2", "w3", "p1", "p2", "pair_cnt",
                        F.explode(roles).alias("role"))
            .groupBy("w1", "w2", "w3", "role")
            .agg(F.max("pair_cnt").alias("pair_cnt"), F.max("p1").alias("p1"),
                 F.max("p2").alias("p2")))


def gather_pair_counts(trigrams: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n3, c2, n2)`` for triples with both a prefix and a suffix row."""
    gathered = (pair_counts.groupBy("w1", "w2", "w3")
                .agg(F.max(F.when(F.col("role") == PREFIX, F.col("pair_cnt"))).alias("c2"),
                     F.max(F.when(F.col("role") == SUFFIX, F.col("pair_cnt"))).alias("n2"))
                .where(F.col("c2").isNotNull() & F.col("n2").isNotNull()))
    return (trigrams.select("w1", "w2", "w3", F.col("cnt").alias("n3"))
            .join(gathered, ["w1", "w2", "w3"], "inner")
            .select("w1", "w2", "w3", "n3", "c2", "n2"))


def attach_word_counts(rows: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Add c1 (count of w2) and n1 (count of w3); rows missing either drop out."""
    middle = unigrams.select(F.col("w").alias("w2"), F.col("cnt").alias("c1"))
    last = unigrams.select(F.col("w").alias("w3"), F.col("cnt").alias("n1"))
    return rows.join(middle, "w2", "inner").join(last, "w3", "inner")


def with_corpus_total(rows: DataFrame, c0: Column) -> DataFrame:
    return rows.withColumn("c0", c0)


def suffix_evidence(bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """``(w2, w3, n2, c1, n1)`` for every pair whose two words have counts.

    n2, c1 and n1 depend only on the last two words of a triple, so they are
    joined once per pair instead of once per triple.
    """
    suffix = bigrams.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                            F.col("cnt").alias("n2"))
    return attach_word_counts(suffix, unigrams)


def trigram_evidence(trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame,
                     c0: Column | None = None) -> DataFrame:
    """The six counts of every scorable triple (direct route).

    A triple is scorable when (w1, w2) and (w2, w3) have pair counts and w2
    and w3 have word counts; w1 needs no word count.  The triple table, the
    largest, takes part in two joins only: one with the pair table carrying
    the counts of its last two words, keyed by (w2, w3), and one with the pair
    counts of its context, keyed by (w1, w2).
    """
    c0 = corpus_total_column(unigrams) if c0 is None else c0
    prefix = bigrams.select("w1", "w2", F.col("cnt").alias("c2"))
    rows = (trigrams.select("w1", "w2", "w3", F.col("cnt").alias("n3"))
            .join(suffix_evidence(bigrams, unigrams), ["w2", "w3"], "inner")
            .join(prefix, ["w1", "w2"], "inner"))
    return with_corpus_total(rows, c0).select(*EVIDENCE_COLUMNS)


def staged_evidence(trigrams: DataFrame, pair_counts: DataFrame, unigrams: DataFrame,
                    c0: Column | None = None) -> DataFrame:
    """The six counts from stored pair-count rows (staged route).

    Word counts are joined to the distinct suffix pairs, so triples never meet
    on a single frequent word.
    """
    c0 = corpus_total_column(unigrams) if c0 is None else c0
    tails = pair_counts.where(F.col("role") == SUFFIX).select("w2", "w3").distinct()
    rows = gather_pair_counts(trigrams, pair_counts).join(
        attach_word_counts(tails, unigrams), ["w2", "w3"])
    return with_corpus_total(rows, c0).select(*EVIDENCE_COLUMNS)


def scorable_trigrams(trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Triple counts whose pairs and last two words all have counts.

    Pairs whose two words have counts are found once on the pair table, so
    the triple table takes part in two semi-joins only.
    """
    suffix = suffix_evidence(bigrams, unigrams).select("w2", "w3")
    prefix = bigrams.select("w1", "w2")
    return (trigrams.join(suffix, ["w2", "w3"], "left_semi")
            .join(prefix, ["w1", "w2"], "left_semi")
            .select("w1", "w2", "w3", "cnt"))


def unscorable_flags(trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Every triple with a flag for each count it lacks.

    The suffix-pair, middle-word and last-word flags depend only on
    ``(w2, w3)``, so they are decided once per distinct ``(w2, w3)`` of the
    triples; the triple table then takes part in two joins only.
    """
    suffix = bigrams.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"),
                            F.lit(True).alias("_s"))
    middle = unigrams.select(F.col("w").alias("w2"), F.lit(True).alias("_m"))
    last = unigrams.select(F.col("w").alias("w3"), F.lit(True).alias("_l"))
    tail_flags = (trigrams.select("w2", "w3").distinct()
                  .join(suffix, ["w2", "w3"], "left")
                  .join(middle, "w2", "left")
                  .join(last, "w3", "left")
                  .select("w2", "w3",
                          F.col("_s").isNull().alias("no_suffix"),
                          F.col("_m").isNull().alias("no_w2"),
                          F.col("_l").isNull().alias("no_w3")))
    prefix = bigrams.select("w1", "w2", F.lit(True).alias("_p"))
    return (trigrams.join(tail_flags, ["w2", "w3"], "inner")
            .join(prefix, ["w1", "w2"], "left")
            .select("w1", "w2", "w3", "cnt", F.col("_p").isNull().alias("no_prefix"),
                    "no_suffix", "no_w2", "no_w3"))


def unscorable_trigrams(trigrams: DataFrame, bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Triples that get no score, with a flag for each missing count."""
    flagged = unscorable_flags(trigrams, bigrams, unigrams)
    return flagged.where(F.col("no_prefix") | F.col("no_suffix") | F.col("no_w2") | F.col("no_w3"))


def interpolation_weights(evidence: DataFrame) -> DataFrame:
    """Add k2 = k(n2) and k3 = k(n3)."""
    return (evidence.withColumn("k2", interpolation_weight(F.col("n2")))
            .withColumn("k3", interpolation_weight(F.col("n3"))))


def with_score(evidence: DataFrame) -> DataFrame:
    """Evidence rows plus ``prob``; rows with a zero denominator are dropped."""
    prob = interpolated_score(F.col("n3"), F.col("c2"), F.col("n2"), F.col("c1"),
                              F.col("n1"), F.col("c0"))
    return evidence.withColumn("prob", prob).where(F.col("prob").isNotNull())


def score_trigrams(evidence: DataFrame) -> DataFrame:
    """``(w1, w2, w3, prob)``; triples with a zero denominator get no row."""
    return with_score(evidence).select("w1", "w2", "w3", "prob")


def format_scores(scores: DataFrame) -> DataFrame:
    """Add ``prob_text``, the six-decimal text of the score."""
    return scores.withColumn("prob_text", score_text(F.col("prob")))
