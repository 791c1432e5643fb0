"""Jobs write their figures and tables beside the rows they return."""

import os
import shutil

from compare import rows_of, same_rows
from sample_data import data_dir
from jobscope.operators import cleaning
from jobscope.plans import csv_files, pages, postings, publish
from jobscope.session import job_folder
from jobscope.sources import read_postings
from jobscope.streaming import feed_streams

FOLDER = data_dir("odd")


def new_tables(spark, prefix, job):
    """What ``job`` returns, and the only folder with that prefix that it made."""
    root = job_folder(spark)
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    rows = job(spark, FOLDER).collect()
    (made,) = [f for f in os.listdir(root) if f not in before and f.startswith(prefix + "-")]
    return rows, os.path.join(root, made)


def test_ranking_page_writes_its_figure(spark):
    rows, folder = new_tables(spark, "count_jobs_page", postings.count_jobs_page)
    page = pages.count_jobs_page(read_postings(spark, FOLDER))
    assert rows == page.rows.collect()
    assert spark.read.parquet(os.path.join(folder, "figures")).collect() == page.figures.collect()


def test_report_writes_every_section(spark):
    skills, folder = new_tables(spark, "batch_report", postings.batch_report)
    assert skills == sorted(skills, key=lambda r: (-r.n, r.skill))
    expected = cleaning.clean_counts(read_postings(spark, FOLDER)).collect()
    assert spark.read.parquet(os.path.join(folder, "counts")).collect() == expected


def test_published_counts(spark):
    clean = publish.publish_clean_postings(spark, FOLDER)
    counts = publish.read_published(spark, job_folder(spark, "clean_postings_counts")).first()
    assert counts == (read_postings(spark, FOLDER).count(), clean.count())


def test_csv_tables_add_up(spark):
    loaded = csv_files.load_postings_csv(spark, FOLDER).count()
    rejected = csv_files.csv_record_validation(spark, FOLDER).count()
    accepted = publish.read_published(spark, job_folder(spark, "csv_validation", "postings")).count()
    assert publish.read_published(spark, job_folder(spark, "loaded_postings")).count() == loaded == accepted + rejected


def test_stream_goes_on_after_a_batch_broken_off(spark, scratch):
    expected = rows_of(feed_streams.stream_jobs_per_company(spark, FOLDER, scratch).collect())
    job = os.path.join(scratch, "stream_jobs_per_company")
    # As if the run had ended before its only micro-batch was committed.
    commits = os.path.join(job, "checkpoint", "commits")
    shutil.copytree(os.path.join(job, "checkpoint"), os.path.join(scratch, "broken", "stream_jobs_per_company", "checkpoint"), ignore=lambda d, names: names if d == commits else [])
    again = feed_streams.stream_jobs_per_company(spark, FOLDER, os.path.join(scratch, "broken"))
    assert expected and same_rows(rows_of(again.collect()), expected, ordered=False) is None
    # A finished run has nothing left to read.
    assert same_rows(rows_of(feed_streams.stream_jobs_per_company(spark, FOLDER, scratch).collect()), expected, ordered=False) is None
