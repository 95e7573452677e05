"""Raw corpus lines: reading, parsing into records, quarantine and strict checks.

A corpus is a table of ``(key long, value string)`` lines, one per delivered
record, ``value`` being ``ngram<TAB>year<TAB>match_count[<TAB>...]``.  A line
is *good* when its value is not null, has at least three tab-separated fields
and the third is an integer (optional minus sign, decimal digits) within the
64-bit range.  The year is kept when it is all digits and fits an int, else
it becomes null; fields after the third are ignored.

Every check is a built-in expression evaluated in the scan stage, so parsing
adds no shuffle and bad lines are sorted out where they are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.text import COUNT_PATTERN, FIELD_SEPARATOR, YEAR_PATTERN

# Reasons a line cannot be read as a record.
REASON_NULL = "null"        # the value is null
REASON_FIELDS = "fields"    # fewer than three tab-separated fields
REASON_COUNT = "count"      # the third field is not a 64-bit integer


@dataclass(frozen=True)
class CorpusTables:
    """Locations of the corpus tables, one Parquet table per corpus.

    ``line_counts`` has ``(n, lines, bad)`` of each corpus if they are known.
    """

    gram1: str
    gram2: str
    gram3: str
    requests: str | None = None
    documents: str | None = None
    line_counts: tuple[tuple[int, int, int], ...] = ()

    @classmethod
    def in_folder(cls, folder: str) -> "CorpusTables":
        """The standard table names inside one folder."""
        base = folder.rstrip("/")
        return cls(gram1=f"{base}/gram1_lines.parquet",
                   gram2=f"{base}/gram2_lines.parquet",
                   gram3=f"{base}/gram3_lines.parquet",
                   requests=f"{base}/context_requests.parquet",
                   documents=f"{base}/documents.parquet")

    def path(self, n: int) -> str:
        return {1: self.gram1, 2: self.gram2, 3: self.gram3}[n]


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet corpus with the explicit line schema (no inference)."""
    return spark.read.schema(schemas.CORPUS_LINES).parquet(path)


def _field(value: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a tab-separated line.

    ``substring_index`` works on the UTF-8 bytes without decoding the line or
    building an array, so repeating it in several predicates stays cheap.
    """
    head = F.substring_index(value, FIELD_SEPARATOR, index + 1)
    return head if index == 0 else F.substring_index(head, FIELD_SEPARATOR, -1)


def _has_three_fields(value: Column) -> Column:
    # Fewer than two tabs leave the line unchanged by the cut at the 2nd tab.
    return F.substring_index(value, FIELD_SEPARATOR, 2) != value


def line_problem(value: Column) -> Column:
    """Why a line is bad ('null', 'fields', 'count'), or null for a good line."""
    count_field = _field(value, 2)
    count_ok = count_field.rlike(COUNT_PATTERN) & count_field.try_cast("long").isNotNull()
    return (F.when(value.isNull(), F.lit(REASON_NULL))
            .when(~_has_three_fields(value), F.lit(REASON_FIELDS))
            .when(~count_ok, F.lit(REASON_COUNT)))


def parse_lines(lines: DataFrame, n: int | None = None, strict: bool = False) -> DataFrame:
    """Typed records ``(n, key, ngram, year, match_count)`` of the good lines.

    Bad lines are skipped.  With ``strict=True`` the first bad line met by a
    task fails the job with an error naming its key, so a build on unclean
    input produces no output at all.
    """
    value = F.col("value")
    year_field = _field(value, 1)
    year = F.when(year_field.rlike(YEAR_PATTERN), year_field.try_cast("int"))
    records = lines.select(
        *([F.lit(n).cast("int").alias("n")] if n is not None else [F.col("n")]),
        F.col("key"),
        line_problem(value).alias("_problem"),
        _field(value, 0).alias("ngram"),
        year.alias("year"),
        _field(value, 2).try_cast("long").alias("match_count"),
    )
    if strict:
        checked = F.when(
            F.col("_problem").isNotNull(),
            F.raise_error(F.concat(F.lit("bad corpus line: key "), F.col("key").cast("string"),
                                   F.lit(" ("), F.col("_problem"), F.lit(")"))))
        records = records.withColumn("_checked", checked).where(F.col("_checked").isNull())
        return records.drop("_problem", "_checked")
    return records.where(F.col("_problem").isNull()).drop("_problem")


def bad_lines(lines: DataFrame, n: int | None = None) -> DataFrame:
    """Lines that cannot be read: ``(n, key, value, reason)``."""
    n_col = F.lit(n).cast("int") if n is not None else F.col("n")
    return (lines.select(n_col.alias("n"), "key", "value",
                         line_problem(F.col("value")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def tag_corpus(lines: DataFrame, n: int) -> DataFrame:
    return lines.select(F.lit(n).cast("int").alias("n"), "key", "value")


def read_corpora(spark: SparkSession, tables: CorpusTables) -> DataFrame:
    """All lines of the three corpora tagged with their n: ``(n, key, value)``."""
    parts = [tag_corpus(read_corpus_lines(spark, tables.path(n)), n) for n in (1, 2, 3)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def read_records(spark: SparkSession, path: str, n: int, strict: bool = False) -> DataFrame:
    """Scan one corpus and parse it into records."""
    return parse_lines(read_corpus_lines(spark, path), n, strict=strict)


def line_counts() -> list[Column]:
    """Totals over corpus lines: how many there are and how many are bad."""
    return [F.count(F.lit(1)).alias("lines"), F.count(line_problem(F.col("value"))).alias("bad")]


def line_check(lines_by_corpus: DataFrame,
               known: Sequence[tuple[int, int, int]] = ()) -> DataFrame:
    """Per corpus (n = 1, 2, 3): number of lines, bad lines, and whether it passed.

    An empty corpus has a row too: no lines, none of them bad.  Where the counts
    ``(n, lines, bad)`` are ``known``, the lines are not read.
    """
    spark = lines_by_corpus.sparkSession
    counted = (spark.createDataFrame(known, "n int, lines long, bad long") if known
               else lines_by_corpus.groupBy("n").agg(*line_counts()))
    corpora = spark.range(1, 4).select(F.col("id").cast("int").alias("n"))
    return (corpora.join(counted, "n", "left").fillna(0, ["lines", "bad"])
            .withColumn("passed", F.col("bad") == 0).select("n", "lines", "bad", "passed"))
