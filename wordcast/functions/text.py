"""Column expressions for splitting corpus lines and n-grams into words.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder word that the word counts leave out; the corpus total is
# stored under it in the text table of word counts.
TOTAL_WORD = "*"

# A corpus line is 'ngram<TAB>year<TAB>match_count[<TAB>more fields]'.
FIELD_SEPARATOR = "\t"

# A match count is an optional minus sign followed by decimal digits.  The
# anchors \A and \z match the whole field (a plain $ would accept a trailing
# line break).
COUNT_PATTERN = r"\A-?[0-9]+\z"
YEAR_PATTERN = r"\A[0-9]+\z"

# Words of a request phrase or a document: maximal runs of characters other
# than space, tab, carriage return and line feed.
WORD_RUN_PATTERN = "[^ \t\r\n]+"


def ngram_tokens(ngram: Column) -> Column:
    """Words of an n-gram: split on single spaces, empty pieces dropped.

    Leading, doubled and trailing spaces therefore do not change the words.
    Words keep case, accents and Unicode form exactly.
    """
    return F.array_remove(F.split(ngram, " ", -1), "")


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters (space, tab, CR, LF)."""
    return F.regexp_extract_all(text, F.lit(WORD_RUN_PATTERN), 0)


def join_words(*cols: Column | str) -> Column:
    """Words joined by single spaces, the key format of the text tables."""
    return F.concat_ws(" ", *cols)
