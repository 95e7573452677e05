"""Helpers the operators share: stored intermediate tables and row identity."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.session import new_work_dir

# Two independent 64-bit hashes name a row in later joins.  Rows that agree in
# every column share them.
ROW_KEY = ("_row_a", "_row_b")
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
OTHERS = "other_columns"


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation of earlier
    stages) and gives the planner the table's real size, so that it broadcasts
    the table in a join only when it is small.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add the ROW_KEY columns, hashes of all columns (or of those given)."""
    names = list(columns or df.columns)
    cells = [F.col(f"`{name}`") for name in names]
    nulls = F.concat(*[F.when(cell.isNull(), "1").otherwise("0") for cell in cells])
    return df.withColumns({
        ROW_KEY[0]: F.xxhash64(nulls, *cells),
        ROW_KEY[1]: F.xxhash64(F.lit("second"), *reversed(cells), nulls),
    })


def keeps_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a filter of documents work beside any other columns, whatever their names.

    Columns that documents do not have of themselves travel in one struct, so
    none can clash with a name that the filter uses inside.
    """
    @wraps(step)
    def run(docs: DataFrame, *args, **settings) -> DataFrame:
        others = [name for name in docs.columns if name not in DOCUMENT_COLUMNS]
        if not others:
            return step(docs, *args, **settings)
        own = [name for name in docs.columns if name in DOCUMENT_COLUMNS]
        packed = docs.select(*own, F.struct(*[F.col(f"`{name}`") for name in others]).alias(OTHERS))
        return step(packed, *args, **settings).select(*[
            name if name in own else F.col(OTHERS).getField(name).alias(name)
            for name in docs.columns])
    return run


def same(left: Column, right: Column) -> Column:
    """Equality in which two nulls are equal."""
    return left.eqNullSafe(right)


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
