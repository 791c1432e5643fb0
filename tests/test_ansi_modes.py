"""Results do not depend on the session's ANSI mode."""

import pytest

from compare import rows_of, same_rows
from sample_data import data_dir
from jobscope.plans import csv_files, postings

JOBS = [
    postings.years_experience,
    postings.phrases_per_posting_histogram,
    postings.skill_pair_counts,
    postings.skill_occurrences,
    postings.summary_stats,
    csv_files.csv_record_validation,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_with_ansi_off(spark, job):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    on = rows_of(job(spark, folder).collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = rows_of(job(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert same_rows(on, off, ordered=False) is None
