"""The command line: listing jobs and running one into a new folder."""

import os

from sample_data import data_dir
from jobscope.__main__ import available_jobs, main


def test_lists_the_jobs():
    jobs = available_jobs()
    assert {"jobs_per_company", "load_postings_csv", "current_postings", "feed_batch_audit"} <= set(jobs)
    assert "read_postings" not in jobs


def test_runs_a_job(spark, scratch):
    out = os.path.join(scratch, "companies")
    assert main(["jobs_per_company", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert [f.name for f in written.schema.fields] == ["Company", "n"]
    assert written.count() == available_jobs()["jobs_per_company"](spark, data_dir("sf0.001")).count()
