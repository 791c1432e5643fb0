"""Frequency tables, rankings and top-k.

A frequency table has the key columns and ``n``, a bigint count.  Rankings
order by ``n`` descending and break ties by the key ascending (binary, i.e.
code-point order), so every ranking and every top-k is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def value_counts(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key; partial counts are combined map-side, so a hot
    key (one employer holding a third of all rows) costs one row per task in
    the shuffle."""
    return df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias(name))


def rank_order(key: str | Sequence[str], name: str = "n") -> list[Column]:
    """Sort order of a ranking: count descending, then each key ascending."""
    return [F.col(name).desc()] + [F.col(k).asc_nulls_first() for k in _keys(key)]


def ranked(counts: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """A frequency table in ranking order (a global range-partitioned sort)."""
    return counts.orderBy(*rank_order(key, name))


def top_k(counts: DataFrame, key: str | Sequence[str], k: int, name: str = "n") -> DataFrame:
    """The first ``k`` rows of the ranking.

    Sort and limit stay adjacent so Spark plans a TakeOrderedAndProject: each
    task keeps its own top ``k`` and only those reach the final merge.
    """
    return counts.orderBy(*rank_order(key, name)).limit(k)


def with_share_of_rows(top: DataFrame, name: str = "n") -> DataFrame:
    """Adds ``share``: ``n`` over the sum of ``n`` of the rows given.

    Meant for a top-k result; the window has no partition key, which is safe
    only because the input is already limited to ``k`` rows.
    """
    total = F.sum(name).over(Window.partitionBy())
    return top.withColumn("share", F.col(name) / total)


def with_share_of_total(counts: DataFrame, name: str = "n") -> DataFrame:
    """Adds ``share``: ``n`` over the sum of ``n`` of all rows.

    The total is a scalar subquery (one row), so the table itself is never
    gathered into one partition.
    """
    total = counts.agg(F.sum(name)).scalar()
    return counts.withColumn("share", F.col(name) / total)


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row with the exact number of distinct values of each column.

    ``columns`` maps an output name to an input column.  Nulls do not count.
    """
    return df.agg(
        *[F.count_distinct(F.col(c)).alias(out) for out, c in columns.items()]
    )


def approx_distinct_counts(
    df: DataFrame, columns: dict[str, str], lg_config_k: int = 14
) -> DataFrame:
    """Like :func:`distinct_counts` from HyperLogLog sketches (Apache
    DataSketches): one pass, no shuffle of values, only one small sketch per
    task and column reaches the final merge.  ``lg_config_k`` = 14 gives a
    relative standard error of about 0.8%.  The sketches themselves
    (``hll_sketch_agg``) can be stored and merged with ``hll_union_agg``.
    """
    return df.agg(
        *[
            F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)), F.lit(0)
            ).cast("bigint").alias(out)
            for out, c in columns.items()
        ]
    )


def top_k_per_group(
    counts: DataFrame,
    group: str,
    key: str,
    k: int,
    name: str = "n",
    rank_name: str = "rank",
) -> DataFrame:
    """For each value of ``group``, its ``k`` keys with the highest ``n``.

    Ties go to the smaller key, so ranks are 1..k without gaps.  The filter on
    ``row_number`` lets Spark insert a per-task group limit before the
    shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(name).desc(), F.col(key).asc())
    return (
        counts.withColumn(rank_name, F.row_number().over(w))
        .where(F.col(rank_name) <= k)
        .withColumn(rank_name, F.col(rank_name).cast("int"))
    )
