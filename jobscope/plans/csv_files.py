"""Named jobs over exported postings CSV files held as a table of lines."""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.files import path_exists
from jobscope.operators.cleaning import clean_rows
from jobscope.plans.publish import publish
from jobscope.session import job_folder, stored, use_checkpoint_root
from jobscope.sources import csv_lines
from jobscope.sources.tables import CSV_LINES, read_postings, read_table


def load_postings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every exported file as a posting of eight string
    columns named by the file's header, published under the shared checkpoint
    folder as ``jobscope/loaded_postings``."""
    return load_and_publish(read_table(spark, folder, CSV_LINES), job_folder(spark, "loaded_postings"))


def load_and_publish(lines: DataFrame, table: str) -> DataFrame:
    """Loads postings from CSV lines and publishes them as a new version of
    ``table`` (eight string columns named by the header); returns the table."""
    return publish(csv_lines.load_postings_csv(lines), table)


@dataclass(frozen=True)
class Validation:
    """Outputs of checking exported files record by record, all derived from
    ``classified`` (records with their field count and rejection reason)."""

    classified: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return csv_lines.rejected_records(self.classified)

    @property
    def accepted(self) -> DataFrame:
        return csv_lines.accepted_postings(self.classified)

    @property
    def per_file(self) -> DataFrame:
        return csv_lines.validation_counts(self.classified)

    def publish(self, folder: str) -> dict[str, DataFrame]:
        """Publishes the quarantine, the accepted postings and the per-file
        counts as new versions of tables under ``folder``.

        The classified records are checkpointed first, so the lines are cut
        into records once for all three tables.
        """
        use_checkpoint_root(self.classified.sparkSession)
        done = Validation(self.classified.checkpoint())
        return {
            name: publish(df, posixpath.join(folder, name))
            for name, df in (("quarantine", done.rejected), ("postings", done.accepted), ("per_file", done.per_file))
        }


def validate_csv_files(lines: DataFrame) -> Validation:
    """Quarantine records without exactly the header's number of well-quoted
    fields; load the rest as postings; count both per file."""
    return Validation(csv_lines.classify_records(csv_lines.csv_records(lines)))


def csv_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of rejected CSV records.

    It is published under the shared checkpoint folder in
    ``jobscope/csv_validation``, beside the accepted postings and the counts
    per file.
    """
    checked = validate_csv_files(read_table(spark, folder, CSV_LINES))
    return checked.publish(job_folder(spark, "csv_validation"))["quarantine"]


def rows_not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The ``rows`` (distinct, without nulls) that equal no row of ``known``.

    ``known`` is first reduced to rows with the hash of one of ``rows``.  If
    these are few, it is only scanned, never shuffled.
    """
    columns = rows.columns
    hashed = rows.select(F.xxhash64(*columns).alias("hash")).distinct()
    alike = known.select(*columns, F.xxhash64(*columns).alias("hash")).join(hashed, "hash", "left_semi")
    return rows.join(alike.select(*columns).distinct(), columns, "left_anti")


def import_records(lines: DataFrame, postings: DataFrame, table: str) -> DataFrame:
    """Adds the complete records of CSV ``lines`` that are not among ``postings`` to ``table``.

    ``table`` is a Parquet folder, made if it is absent.  Records that it holds
    already are not added again, so files can be imported repeatedly.  Returns
    the records that are new to ``postings``.
    """
    spark = lines.sparkSession
    # Each step is written out, so that lines are cut into fields once, and fields into values once.
    records = stored(csv_lines.csv_records(lines).select("fields", "header"), "csv_records")
    accepted = stored(csv_lines.accepted_postings(csv_lines.classify_records(records)), "accepted_records")
    new = stored(rows_not_in(stored(clean_rows(accepted), "complete_records"), postings), "new_postings")
    missing = rows_not_in(new, spark.read.schema(new.schema).parquet(table)) if path_exists(spark, table) else new
    missing.write.mode("append").parquet(table)
    return new


def import_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """New complete postings of the exported CSV files, added to the table of
    imported postings that is kept for this folder under the shared checkpoint
    folder."""
    name = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return import_records(read_table(spark, folder, CSV_LINES), read_postings(spark, folder), job_folder(spark, "imported_postings", name))
