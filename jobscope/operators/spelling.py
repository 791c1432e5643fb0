"""One spelling for values that differ only in case or white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.numeric import TRIM
from jobscope.operators.frequency import value_counts
from jobscope.schema import WHITESPACE_CLASS
from jobscope.session import stored

NAMED_COLUMNS = ("Title", "Company", "Location")
#: A value is frequent if it has at least this part of all rows, so no more values are.
FREQUENT_VALUES = 1000


def normal_form(value: Column | str) -> Column:
    """A value trimmed, with single spaces for inner white space, in lower case."""
    c = F.col(value) if isinstance(value, str) else value
    return F.lower(F.regexp_replace(F.regexp_replace(c, TRIM, ""), f"[{WHITESPACE_CLASS}]++", " "))


def common_spellings(counts: DataFrame, column: str) -> DataFrame:
    """Adds ``common``, the most frequent value of the same normal form, to values with their number ``n``.

    Ties go to the first in code-point order.
    """
    counts = counts.withColumn("form", normal_form(column))
    common = counts.groupBy("form").agg(F.min(F.struct((-F.col("n")).alias("order"), F.col(column).alias("common"))).alias("first"))
    return counts.join(common, "form").select(column, "n", "first.common")


def respelled(postings: DataFrame, spellings: DataFrame, column: str, total: int) -> DataFrame:
    """``postings``, ``total`` rows, with the common one of ``spellings`` for each value in ``column``.

    Values that many rows share are looked up in a small table that every task
    holds.  Their rows are then dealt out by their contents, so that no task
    gets all rows of one employer.
    """
    frequent = F.col("n") * FREQUENT_VALUES >= total
    known = spellings.where(frequent).select(column, F.col("common").alias("_known"))
    # Lengths are not negative, so rows with a known spelling meet no partner.
    others = spellings.where(~frequent & (F.col(column) != F.col("common"))).select(column, F.length(column).cast("long").alias("_dealt"), "common")
    dealt = F.when(F.col("_known").isNull(), F.length(column).cast("long")).otherwise(-1 - F.pmod(F.xxhash64(*postings.columns), F.lit(1 << 31)))
    rows = postings.join(F.broadcast(known), column, "left").withColumn("_dealt", dealt)
    return rows.join(others, [column, "_dealt"], "left").withColumn(column, F.coalesce("_known", "common", column)).select(*postings.columns)


def standardise(postings: DataFrame, columns: Sequence[str] = NAMED_COLUMNS) -> DataFrame:
    """``postings`` with the commonest spelling of each value in ``columns``, then equal ones kept once.

    ``postings`` are clean rows.
    """
    postings = stored(postings, "postings")
    total = postings.count()
    renamed = postings
    for column in columns:
        spellings = stored(common_spellings(value_counts(postings, column), column), "spellings")
        renamed = respelled(renamed, spellings, column, total)
    return renamed.dropDuplicates()
