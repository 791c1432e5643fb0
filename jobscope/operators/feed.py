"""Operators over the scraper feed: versions, lateness and batch checks.

A feed row is one version of a posting in a delivered batch.  A row is late
when it was received more than 48 hours after it was scraped.  Days are UTC
calendar days, computed from epoch microseconds so the session time zone
never changes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.skills import skill_phrase_counts
from jobscope.schema import POSTING_COLUMNS

LATE_AFTER_HOURS = 48
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def is_late(received: str = "received_at", scraped: str = "scraped_at", hours: int = LATE_AFTER_HOURS) -> Column:
    """True where a row arrived more than ``hours`` after it was scraped."""
    gap = F.unix_micros(F.col(received)) - F.unix_micros(F.col(scraped))
    return gap > F.lit(hours * _MICROS_PER_HOUR)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def complete(columns: Sequence[str] = POSTING_COLUMNS) -> Column:
    """True where none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_version_key(columns: Sequence[str] = POSTING_COLUMNS) -> Column:
    """Ordering struct of a version: latest scrape, then latest receipt, then
    greatest batch, then greatest posting columns (null lowest).  The max of
    this struct is the current version, and the struct carries the values."""
    return F.struct("scraped_at", "received_at", "batch_id", *columns)


def version_summaries(feed: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """One row per posting_id: ``latest``, the ordering struct of its current
    version (see :func:`latest_version_key`), and ``versions``, its rows.

    ``max`` over the struct is an ordinary partial aggregate, so a posting
    with millions of versions is reduced map-side.  Summaries merge: the
    summary of a union is the max of the ``latest`` and the sum of the
    ``versions`` of the parts (see :func:`merge_summaries`).
    """
    return feed.groupBy("posting_id").agg(
        F.max(latest_version_key(columns)).alias("latest"), F.count(F.lit(1)).alias("versions")
    )


def merge_summaries(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upserts version summaries of new rows into a current table."""
    return (
        current.unionByName(updates)
        .groupBy("posting_id")
        .agg(F.max("latest").alias("latest"), F.sum("versions").alias("versions"))
    )


def current_postings(summaries: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """posting_id, scraped_at and the posting columns of each current
    version, with ``versions``."""
    return summaries.select(
        "posting_id",
        F.col("latest.scraped_at").alias("scraped_at"),
        *[F.col(f"latest.{c}").alias(c) for c in columns],
        "versions",
    )


def scraped_versions(feed: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """The row that counts of those with equal posting_id and scraped_at: the
    last received, then by batch and posting columns as for current versions.

    A partial aggregate, so redelivered copies collapse map-side, and what is
    left of several parts of a feed can be put through it again.
    """
    counts = F.max(F.struct("received_at", "batch_id", *columns)).alias("row")
    return feed.groupBy("posting_id", "scraped_at").agg(counts).select("posting_id", "scraped_at", "row.*")


def posting_periods(versions: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """One row per state of a posting: ``posting_id``, ``valid_from``, ``valid_to`` and ``columns``.

    ``versions`` has one row per posting and time of scraping.  Neighbours that
    are equal in all ``columns`` are one state; the last one's ``valid_to`` is null.
    """
    by_time = Window.partitionBy("posting_id").orderBy("scraped_at")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_time))
    starts = versions.withColumn("new", (F.row_number().over(by_time) == 1) | ~same).where("new")
    ends = F.lead("scraped_at").over(by_time)
    return starts.select("posting_id", F.col("scraped_at").alias("valid_from"), ends.alias("valid_to"), *columns)


def batch_audit(feed: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """One row per batch_id: received_at (latest), rows, distinct postings,
    copies (rows minus distinct rows), incomplete rows and late rows.

    Rows are first grouped by all their columns, so redelivered copies collapse
    map-side; the per-batch step then runs over distinct rows only.
    """
    all_cols = feed.columns
    distinct = feed.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    return (
        distinct.groupBy("batch_id")
        .agg(
            F.max("received_at").alias("received_at"),
            F.sum(c).alias("rows"),
            F.count_distinct("posting_id").alias("postings"),
            (F.sum(c) - F.count(F.lit(1))).alias("copies"),
            F.coalesce(F.sum(F.when(~complete(columns), c)), F.lit(0)).alias("incomplete"),
            F.coalesce(F.sum(F.when(is_late(), c)), F.lit(0)).alias("late"),
        )
        .orderBy("batch_id")
    )


def posting_days(feed: DataFrame) -> DataFrame:
    """Per (day, posting_id): rows that are not late and late rows."""
    late = is_late()
    return feed.groupBy(utc_day("scraped_at").alias("day"), "posting_id").agg(
        F.count_if(~late).cast("bigint").alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
    )


def daily_postings(days: DataFrame) -> DataFrame:
    """Per day: distinct postings among rows that are not late, those rows,
    and late rows, from :func:`posting_days`."""
    return (
        days.groupBy("day")
        .agg(
            F.count_if(F.col("rows") > 0).cast("bigint").alias("postings"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("late_rows").cast("bigint").alias("late_rows"),
        )
        .orderBy("day")
    )


def feed_postings(feed: DataFrame, columns: Sequence[str] = POSTING_COLUMNS) -> DataFrame:
    """The posting columns of feed rows, ids and times dropped."""
    return feed.select(*columns)


def skill_trend(feed: DataFrame) -> DataFrame:
    """Phrase occurrences per UTC day of scraping: ``day``, ``skill``, ``n``.

    Complete postings count once a day, whatever their ids, so a batch that is
    delivered again changes nothing.
    """
    complete = feed.where(" AND ".join(f"{c} IS NOT NULL" for c in POSTING_COLUMNS))
    rows = complete.select(utc_day("scraped_at").alias("day"), *POSTING_COLUMNS).dropDuplicates()
    return skill_phrase_counts(rows, "Skills", "day")
