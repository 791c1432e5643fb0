"""Profiling a raw table: preview, schema, row count and column statistics.

Statistics come out typed, one row per input column, from a single global
aggregate: each task folds its rows into per-column partial states and only
those states travel to the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.numeric import decimal_value
from jobscope.operators.quantiles import exact_quantiles
from jobscope.functions.text import shorten

QUARTILES = (0.25, 0.5, 0.75)

# percentile_approx accuracy: a returned value's rank lies within
# (1 / accuracy) * m of the exact rank.  Spark's summary() uses the same value.
APPROX_ACCURACY = 10000


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows, repeats and incomplete rows included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column in table order: ordinal (from 0), column_name,
    data_type (Spark's simple type name) and is_nullable.  Built from the
    table's schema as literals; no data is read."""
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("is_nullable"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.range(1).select(F.inline(F.array(*rows)))


def preview_rows(df: DataFrame, n: int = 10, width: int = 10, ordered: bool = True) -> DataFrame:
    """The first ``n`` rows with long cells shortened to ``width`` characters.

    With ``ordered`` the rows are the first ``n`` in ascending order of all
    columns in table order, nulls first (a per-task top-n, no global sort);
    without it any ``n`` rows are taken.
    """
    cols = df.columns
    head = df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]) if ordered else df
    return head.limit(n).select(*[shorten(F.col(c), width).alias(c) for c in cols])


def column_stats(df: DataFrame, quartiles: str | None = None) -> DataFrame:
    """Per-column statistics of a table of any column types.

    One row per column: ``column_name``; ``n``, the non-null count; ``mean``
    and sample ``stddev`` of the values that are decimal numbers, rounded to 4
    places; ``min_value`` and ``max_value`` compared as strings.  With
    ``quartiles='exact'`` adds ``p25``, ``p50`` and ``p75``: for fraction p
    the smallest numeric value with at least p of the values at or below it,
    found by :func:`exact_quantiles` (which runs jobs to narrow its search);
    with ``'approx'`` approximate percentiles of rank error at most 1/10000 of
    the count, in the same single pass as the other statistics.
    """
    if quartiles not in (None, "exact", "approx"):
        raise ValueError("quartiles must be None, 'exact' or 'approx'")
    cols = df.columns
    text = [F.col(c).cast("string") for c in cols]
    num_names = [f"__num{i}" for i in range(len(cols))]
    prepared = df.select(
        *[t.alias(f"__txt{i}") for i, t in enumerate(text)],
        *[decimal_value(t).alias(num_names[i]) for i, t in enumerate(text)],
    )

    def stats(i: int):
        txt, num = F.col(f"__txt{i}"), F.col(num_names[i])
        fields = [
            F.lit(cols[i]).alias("column_name"),
            F.count(txt).alias("n"),
            F.round(F.avg(num), 4).alias("mean"),
            F.round(F.stddev_samp(num), 4).alias("stddev"),
            F.min(txt).alias("min_value"),
            F.max(txt).alias("max_value"),
        ]
        if quartiles == "approx":
            q = F.percentile_approx(num, list(QUARTILES), APPROX_ACCURACY)
            fields += [q[j].alias(name) for j, name in enumerate(("p25", "p50", "p75"))]
        return F.struct(*fields)

    one_row = prepared.agg(F.array(*[stats(i) for i in range(len(cols))]).alias("s"))
    table = one_row.select(F.inline("s"))
    if quartiles != "exact":
        return table
    numbers = prepared.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(num_names[i]).alias("x")) for i, c in enumerate(cols)]
            )
        )
    )
    q = exact_quantiles(numbers, "column_name", "x", QUARTILES)
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("i") == j, F.col("q"))).alias(name) for j, name in enumerate(("p25", "p50", "p75"))]
    )
    return table.join(wide, "column_name", "left")


def describe_stats(df: DataFrame) -> DataFrame:
    """Count, mean, stddev, min and max per column (``DataFrame.describe``)."""
    return column_stats(df)


def summary_stats(df: DataFrame, exact: bool = True) -> DataFrame:
    """:func:`describe_stats` plus quartiles (``DataFrame.summary``), exact by
    default."""
    return column_stats(df, "exact" if exact else "approx")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: nulls, distinct non-null values and the
    shortest and longest value in code points."""
    cols = df.columns
    parts = []
    for c in cols:
        v = F.col(c).cast("string")
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(v.isNull()).cast("bigint").alias("nulls"),
                F.count_distinct(v).alias("distinct_values"),
                F.min(F.length(v)).cast("int").alias("min_length"),
                F.max(F.length(v)).cast("int").alias("max_length"),
            )
        )
    return df.agg(F.array(*parts).alias("p")).select(F.inline("p"))
