"""The application's pages and charts as DataFrames.

Each page is a small table plus the headline figures printed above it.  A
page's table and figures are separate DataFrames so a caller can run only
what it shows; both come from the same lazily planned cleaned table.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.cleaning import clean_count, clean_rows, drop_null_rows
from jobscope.operators.experience import years_experience
from jobscope.operators.frequency import (
    distinct_counts,
    top_k,
    value_counts,
    with_share_of_rows,
)
from jobscope.operators.profiling import (
    describe_stats,
    preview_rows,
    row_count,
    schema_report,
    summary_stats,
)
from jobscope.operators.skills import skill_vocabulary_size, skill_word_counts

# Rows on a ranking page, and bars or slices on a chart.
PAGE_ROWS = 5
CHART_ROWS = 10


@dataclass(frozen=True)
class Page:
    """``rows`` is the table a page shows; ``figures`` one row of numbers
    printed with it (or None)."""

    rows: DataFrame
    figures: DataFrame | None = None

    def publish(self, folder: str) -> DataFrame:
        """Writes the tables ``rows`` and ``figures`` under ``folder``, which
        must not hold them yet; returns the rows read back."""
        if self.figures is not None:
            self.figures.write.parquet(posixpath.join(folder, "figures"))
        path = posixpath.join(folder, "rows")
        self.rows.write.parquet(path)
        return self.rows.sparkSession.read.parquet(path)


def show_data_page(raw: DataFrame, n: int = 10, width: int = 10) -> Page:
    """Any ``n`` raw rows with cells cut to ``width`` characters, and the raw
    row count."""
    return Page(preview_rows(raw, n, width, ordered=False), row_count(raw).withColumnRenamed("n", "total_rows"))


def show_structure_page(raw: DataFrame) -> Page:
    """Per-column count, mean, stddev, min and max, and the schema listing."""
    return Page(describe_stats(raw), schema_report(raw))


def show_summary_page(raw: DataFrame) -> Page:
    """Per-column statistics with approximate quartiles."""
    return Page(summary_stats(raw, exact=False))


def clean_data_page(raw: DataFrame) -> Page:
    """The number of postings left after cleaning."""
    return Page(clean_count(raw))


def ranking_page(raw: DataFrame, key: str, label: str, k: int = PAGE_ROWS) -> Page:
    """The ``k`` most frequent values of ``key`` among clean postings, and the
    number of distinct values as ``label``."""
    # Repeated rows add no distinct values, so the figure needs no clean rows.
    return Page(top_k(value_counts(clean_rows(raw), key), key, k), distinct_counts(drop_null_rows(raw), {label: key}))


def count_jobs_page(raw: DataFrame) -> Page:
    return ranking_page(raw, "Company", "companies")


def job_title_page(raw: DataFrame) -> Page:
    return ranking_page(raw, "Title", "titles")


def areas_page(raw: DataFrame) -> Page:
    return ranking_page(raw, "Location", "locations")


def bar_chart(raw: DataFrame, key: str, k: int = CHART_ROWS) -> Page:
    """Bar data: the ``k`` most frequent values of ``key`` among clean postings."""
    return Page(top_k(value_counts(clean_rows(raw), key), key, k))


def company_pie_chart(raw: DataFrame, k: int = CHART_ROWS) -> Page:
    """Pie data: the ``k`` companies with most clean postings and each one's
    share of those ``k``."""
    top = top_k(value_counts(clean_rows(raw), "Company"), "Company", k)
    return Page(with_share_of_rows(top))


def skills_page(raw: DataFrame, k: int = CHART_ROWS) -> Page:
    """The ``k`` most frequent lower-cased skill words, and the vocabulary size."""
    return Page(
        top_k(skill_word_counts(clean_rows(raw)), "word", k),
        skill_vocabulary_size(drop_null_rows(raw)).withColumnRenamed("n", "words"),
    )


def experience_page(raw: DataFrame) -> Page:
    """Clean postings with YearsExp as integer minimum years, and the number of
    converted rows and of rows whose years could not be read."""
    converted = years_experience(clean_rows(raw))
    figures = converted.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("YearsExp").isNull()).cast("bigint").alias("unreadable"),
    )
    return Page(converted, figures)
