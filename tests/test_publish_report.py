"""Publishing clean postings and writing the batch report."""

import os

from compare import rows_of, same_rows
from sample_data import data_dir
from jobscope.operators.cleaning import clean_rows
from jobscope.plans.publish import publish_clean_rows, read_published
from jobscope.plans.report import BatchReport
from jobscope.sources import read_postings


def test_publish_twice_reads_newest(spark, scratch):
    raw = read_postings(spark, data_dir("odd"))
    table = os.path.join(scratch, "clean")
    first = publish_clean_rows(raw, table)
    second = publish_clean_rows(raw.limit(100), table)
    assert read_published(spark, table).count() == second.count() <= 100
    expected = rows_of(clean_rows(raw).collect())
    assert same_rows(rows_of(first.collect()), expected, ordered=False) is None


def test_report_sections(spark, scratch):
    report = BatchReport(read_postings(spark, data_dir("sf0.001")), materialize="persist")
    sections = report.sections()
    assert set(sections) >= {"preview", "schema", "statistics", "counts", "companies", "skills"}
    counts = sections["counts"].first()
    assert counts.rows_after == report.clean.count()
    assert sections["company_pie"].count() <= 10
    report.write(os.path.join(scratch, "report"))
    assert spark.read.parquet(os.path.join(scratch, "report", "skills")).count() == sections["skills"].count()
    report.release()


def test_report_checkpointed(spark):
    report = BatchReport(read_postings(spark, data_dir("sf0.001")))
    assert report.ranking("Company").count() > 0
