"""Removing incomplete and duplicate postings.

Equality is exact over every column: no trimming, case folding or Unicode
normalisation.  A null in any column, even one no analysis uses, makes a row
incomplete.  Cleaning must run before any projection, or distinct postings
that differ only in a dropped column would collapse into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _complete(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per set of rows equal in all columns; two nulls count as equal.

    Planned as a hash aggregate with a map-side partial step, so a row copied
    millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows with no null in any column, repeats kept.  An empty string is not
    null.

    Written as one IS NOT NULL test per column rather than ``dropna`` (whose
    single expression stays above the scan), so every test is pushed into
    the Parquet reader.
    """
    return df.where(_complete(df.columns))


def _as_one_text(columns: list[str]) -> Column:
    """Text columns without nulls as one text, equal only if all of them are:
    a backslash inside a value is doubled, so the separator occurs in none."""
    return F.concat_ws("\\,", *[F.replace(F.col(c), F.lit("\\"), F.lit("\\\\")) for c in columns])


def clean_rows(df: DataFrame, *keep: str) -> DataFrame:
    """Complete rows, each distinct row once.

    The null filter runs first so incomplete rows never reach the shuffle of
    the de-duplication.  If ``keep`` names columns, only these are returned,
    still once per distinct whole row.  The other columns, which must be text,
    are then only compared, and shuffled as one text: smaller than many short columns.
    """
    complete = drop_null_rows(df)
    if not keep:
        return drop_duplicate_rows(complete)
    others = _as_one_text([c for c in df.columns if c not in keep])
    return drop_duplicate_rows(complete.select(*keep, others.alias("_others"))).select(*keep)


def row_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row (nulls equal to nulls) with the number of its copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def clean_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows_before`` (all rows) and ``rows_after`` (clean rows).

    Both come from one scan and one shuffle: rows are grouped by all columns,
    the copies summed for the raw count and the complete groups counted for
    the clean count.
    """
    cols = df.columns
    copies = row_copies(df)
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count_if(_complete(cols)).cast("bigint").alias("rows_after"),
    )


def clean_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of clean rows."""
    return clean_rows(df).agg(F.count(F.lit(1)).alias("n"))


def duplicate_row_groups(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, with ``copies``, how often each occurs."""
    return row_copies(df).where(F.col("copies") > 1)
