"""The batch report: profile, clean, rank and count skills in one run.

The cleaned table feeds eleven of the sections, so the report materialises
it once instead of de-duplicating the raw table per section.  By default it
is checkpointed to the shared checkpoint folder, which also cuts the lineage:
a lost executor costs a re-read of the checkpoint, not a new de-duplication.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators.cleaning import clean_rows
from jobscope.operators.frequency import ranked, top_k, value_counts, with_share_of_rows
from jobscope.operators.profiling import describe_stats, preview_rows, row_count, schema_report
from jobscope.operators.skills import skill_phrase_counts
from jobscope.session import use_checkpoint_root


class BatchReport:
    """All sections of the report as DataFrames over one cleaned table.

    ``materialize`` is ``"checkpoint"`` (reliable, lineage cut), ``"persist"``
    (memory and disk, recomputed if lost) or ``None`` (each section plans
    its own cleaning).  Call :meth:`release` when done.
    """

    def __init__(self, raw: DataFrame, chart_rows: int = 10, materialize: str | None = "checkpoint"):
        self.raw = raw
        self.chart_rows = chart_rows
        clean = clean_rows(raw)
        if materialize == "checkpoint":
            use_checkpoint_root(raw.sparkSession)
            clean = clean.checkpoint(eager=True)
        elif materialize == "persist":
            clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
        elif materialize is not None:
            raise ValueError("materialize must be 'checkpoint', 'persist' or None")
        self._persisted = materialize == "persist"
        self.clean = clean

    def preview(self) -> DataFrame:
        return preview_rows(self.raw)

    def schema(self) -> DataFrame:
        return schema_report(self.raw)

    def statistics(self) -> DataFrame:
        return describe_stats(self.raw)

    def counts(self) -> DataFrame:
        before = row_count(self.raw).withColumnRenamed("n", "rows_before")
        return before.select("rows_before", row_count(self.clean).scalar().alias("rows_after"))

    def ranking(self, key: str) -> DataFrame:
        return ranked(value_counts(self.clean, key), key)

    def chart(self, key: str) -> DataFrame:
        return top_k(value_counts(self.clean, key), key, self.chart_rows)

    def company_pie(self) -> DataFrame:
        return with_share_of_rows(self.chart("Company"))

    def skill_ranking(self) -> DataFrame:
        """Every phrase by occurrences, most first, ties by phrase."""
        return ranked(skill_phrase_counts(self.clean), "skill")

    def sections(self) -> dict[str, DataFrame]:
        return {
            "preview": self.preview(),
            "schema": self.schema(),
            "statistics": self.statistics(),
            "counts": self.counts(),
            "companies": self.ranking("Company"),
            "titles": self.ranking("Title"),
            "locations": self.ranking("Location"),
            "company_pie": self.company_pie(),
            "title_bars": self.chart("Title"),
            "location_bars": self.chart("Location"),
            "skills": self.skill_ranking(),
        }

    def write(self, folder: str, mode: str = "errorifexists") -> None:
        """Writes every section as a Parquet table ``folder/<section>``; by
        default ``folder`` must not hold them yet."""
        for name, df in self.sections().items():
            df.write.mode(mode).parquet(posixpath.join(folder, name))

    def release(self) -> None:
        if self._persisted:
            self.clean.unpersist()


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and full rankings of a written report as ``section``, ``item`` and
    ``n``, so that reports of several runs can be compared."""

    def section(name: str) -> DataFrame:
        return spark.read.parquet(posixpath.join(folder, name))

    counts = section("counts").unpivot([], ["rows_before", "rows_after"], "item", "n")
    rows = counts.select(F.lit("counts").alias("section"), "item", "n")
    for name, key in (("companies", "Company"), ("titles", "Title"), ("locations", "Location"), ("skills", "skill")):
        rows = rows.union(section(name).select(F.lit(name), key, "n"))
    return rows
