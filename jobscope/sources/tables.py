"""Reading the tables a job board delivers.

Parquet is the default: the scan is vectorised and Catalyst pushes filters
and column selections into it.  CSV files are read with a header and every
column as a nullable string, like the export they come from.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

POSTINGS = "job_postings"
CSV_LINES = "posting_csv_lines"
FEED = "posting_feed"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) inside ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` from ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings table (eight nullable string columns) from ``folder``."""
    return read_table(spark, folder, POSTINGS)


def read_postings_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Postings CSV files with a header; all columns nullable strings.

    Spark's CSV defaults apply (an empty field is null, the text ``null``
    stays text, blank lines are skipped, short rows are padded with nulls).
    Further reader options pass through; ``multiLine`` makes a file
    unsplittable, so prefer it only when fields hold line breaks.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)
