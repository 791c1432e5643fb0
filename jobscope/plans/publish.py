"""Publishing the clean postings once, as a table later jobs read.

A table is a folder of versions; each publication writes a new version
folder and readers take the newest, so a new publication replaces the
earlier contents for every reader without deleting any files.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators.cleaning import clean_rows
from jobscope.operators.profiling import row_count
from jobscope.session import job_folder
from jobscope.sources.tables import read_postings
from jobscope.files import child_names, path_exists


def _version_name() -> str:
    """A name that sorts after every earlier version's: the publication time
    in nanoseconds, zero-padded, then a random suffix against collisions."""
    return f"version={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version of ``table``, or None."""
    versions = sorted(
        n for n in child_names(spark, table)
        if n.startswith("version=") and path_exists(spark, posixpath.join(table, n, "_SUCCESS"))
    )
    return posixpath.join(table, versions[-1]) if versions else None


def publish(df: DataFrame, table: str) -> DataFrame:
    """Writes ``df`` as a new version of ``table`` and returns it read back."""
    folder = posixpath.join(table, _version_name())
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of ``table``."""
    folder = latest_version(spark, table)
    if folder is None:
        raise FileNotFoundError(f"nothing published under {table}")
    return spark.read.parquet(folder)


def publish_clean_rows(raw: DataFrame, table: str) -> DataFrame:
    """Publishes the clean rows of ``raw`` as a new version of ``table``.

    One job: the null tests are pushed into the scan, the de-duplication runs
    once, and later analyses read the result instead of repeating it.
    Publishing the same input again gives the same rows.
    """
    return publish(clean_rows(raw), table)


def publish_clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings of ``folder`` published under the shared checkpoint
    folder as ``jobscope/clean_postings`` and read back.

    The row counts before and after are published beside them, as
    ``jobscope/clean_postings_counts``.
    """
    raw = read_postings(spark, folder)
    clean = publish_clean_rows(raw, job_folder(spark, "clean_postings"))
    before = row_count(raw).withColumnRenamed("n", "rows_before")
    publish(before.select("rows_before", row_count(clean).scalar().alias("rows_after")), job_folder(spark, "clean_postings_counts"))
    return clean
