"""Column expressions of the interpolated trigram score.

For a triple (w1, w2, w3) with counts

    n3 = count(w1 w2 w3)   c2 = count(w1 w2)
    n2 = count(w2 w3)      c1 = count(w2)
    n1 = count(w3)         c0 = all word occurrences

the score is

    prob = k3*n3/c2 + (1-k3)*k2*n2/c1 + (1-k3)*(1-k2)*n1/c0

with the count-dependent weights k(x) = (ln(x+1)+1) / (ln(x+1)+2),
k2 = k(n2) and k3 = k(n3).  The weights lie in [0.5, 1) and grow with the
count, so better-attested longer contexts get more weight.  Scores are not
normalised per context.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are stored and ranked at six decimals.
SCORE_DECIMALS = 6


def interpolation_weight(count: Column) -> Column:
    """k(x) = (ln(x+1)+1) / (ln(x+1)+2), natural logarithm."""
    log_term = F.log(count.cast("double") + F.lit(1.0))
    return (log_term + F.lit(1.0)) / (log_term + F.lit(2.0))


def interpolated_score(n3: Column, c2: Column, n2: Column, c1: Column, n1: Column,
                       c0: Column, k2: Column | None = None,
                       k3: Column | None = None) -> Column:
    """The score formula; null (not infinite or NaN) when a denominator is 0."""
    k2 = interpolation_weight(n2) if k2 is None else k2
    k3 = interpolation_weight(n3) if k3 is None else k3
    one = F.lit(1.0)
    trigram_term = F.try_divide(k3 * n3.cast("double"), c2.cast("double"))
    bigram_term = F.try_divide((one - k3) * k2 * n2.cast("double"), c1.cast("double"))
    unigram_term = F.try_divide((one - k3) * (one - k2) * n1.cast("double"), c0.cast("double"))
    return trigram_term + bigram_term + unigram_term


def score_with_gaps(n3: Column, c2: Column, n2: Column, c1: Column, n1: Column,
                    c0: Column) -> Column:
    """The score formula where counts may be missing (null), which then count as 0.

    A fraction with a missing or zero denominator is 0, so a triple with all six
    counts keeps its score and any other is scored by what is known of it.
    """
    def share(count: Column, total: Column) -> Column:
        return F.coalesce(F.try_divide(count.cast("double"), total.cast("double")), F.lit(0.0))

    n3, n2, n1 = (F.coalesce(count, F.lit(0)) for count in (n3, n2, n1))
    k2, k3, one = interpolation_weight(n2), interpolation_weight(n3), F.lit(1.0)
    return (k3 * share(n3, c2) + (one - k3) * k2 * share(n2, c1)
            + (one - k3) * (one - k2) * share(n1, c0))


def rounded_score(prob: Column) -> Column:
    """The score rounded half up to six decimals, the ranking key."""
    return F.round(prob, SCORE_DECIMALS)


def score_text(prob: Column) -> Column:
    """Six-decimal text of a score: '0.426289', '0.000000' for tiny scores.

    Rounds first and formats second, so a value such as 0.0078125 prints as
    0.007813 (half up) and the text always equals the ranking key.
    """
    return F.format_string("%.6f", rounded_score(prob))
