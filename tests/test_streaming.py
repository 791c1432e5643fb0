"""Streaming feed jobs: results equal the batch answer whatever the
micro-batch split, and a stopped job resumes without loss or double count."""

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of, same_rows
from sample_data import data_dir
from jobscope.operators import cleaning, feed as feed_ops, frequency, skills
from jobscope.streaming import feed_streams as fs


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.parquet(data_dir("odd") + "/posting_feed.parquet")


def write_parts(feed, folder, parts=6):
    """Writes the feed as ``parts`` files, rows shuffled between them."""
    feed.repartition(parts).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def batch_answers(feed):
    posts = feed.select(*fs.POSTING_COLUMNS)
    clean = cleaning.clean_rows(posts)
    return {
        "jobs_per_company": frequency.value_counts(clean, "Company"),
        "skill_word_counts": skills.skill_word_counts(clean),
        "current_postings": feed_ops.version_summaries(feed),
        "posting_days": feed_ops.posting_days(feed),
    }


JOBS = {
    "jobs_per_company": fs.jobs_per_company_job,
    "skill_word_counts": fs.skill_word_counts_job,
    "current_postings": fs.current_postings_job,
    "posting_days": fs.posting_days_job,
}


@pytest.mark.parametrize("name", list(JOBS))
def test_stream_equals_batch_with_small_microbatches(spark, feed, scratch, name):
    src = os.path.join(scratch, "feed")
    write_parts(feed, src)
    stream = fs.read_feed_stream(spark, src, max_files_per_trigger=2)
    job = JOBS[name](stream, os.path.join(scratch, "job"))
    job.run_available()
    expected = rows_of(batch_answers(feed)[name].collect())
    assert same_rows(rows_of(job.result().collect()), expected, ordered=False) is None


def test_resume_after_stop(spark, feed, scratch):
    src = os.path.join(scratch, "feed")
    staged = os.path.join(scratch, "staged")
    names = write_parts(feed, staged)
    os.makedirs(src)
    for name in names[:3]:
        os.link(os.path.join(staged, name), os.path.join(src, name))
    folder = os.path.join(scratch, "job")
    first = fs.jobs_per_company_job(fs.read_feed_stream(spark, src, 1), folder)
    first.run_available()
    for name in names[3:]:
        os.link(os.path.join(staged, name), os.path.join(src, name))
    # A new run over the same checkpoint reads only the files not yet read.
    second = fs.jobs_per_company_job(fs.read_feed_stream(spark, src, 1), folder)
    second.run_available()
    expected = rows_of(batch_answers(feed)["jobs_per_company"].collect())
    assert same_rows(rows_of(second.result().collect()), expected, ordered=False) is None


def test_replayed_epoch_changes_nothing(spark, feed, scratch):
    job = fs.jobs_per_company_job(fs.read_feed_stream(spark, data_dir("odd") + "/posting_feed.parquet"), os.path.join(scratch, "job"))
    job.run_available()
    before = rows_of(job.result().collect())
    # A replay hands the same micro-batch to the sink again.
    stored = spark.read.parquet(job.table.path).where("epoch = 0").drop("epoch")
    replay = spark.createDataFrame(stored.collect(), stored.schema)
    job.table.write_batch(replay, 0)
    job.table.write_batch(replay, 0)
    after = rows_of(job.result().collect())
    assert same_rows(before, after, ordered=False) is None


def test_clean_counts_stream(spark):
    got = rows_of(fs.stream_clean_counts(spark, data_dir("odd")).collect())
    feed = spark.read.parquet(data_dir("odd") + "/posting_feed.parquet")
    expected = [(feed.count(), cleaning.clean_rows(feed.select(*fs.POSTING_COLUMNS)).count())]
    assert got == expected


def test_empty_stream_gives_empty_result(spark, feed, scratch):
    src = os.path.join(scratch, "empty")
    feed.limit(0).write.parquet(src)
    job = fs.jobs_per_company_job(fs.read_feed_stream(spark, src), os.path.join(scratch, "job"))
    job.run_available()
    assert job.result().count() == 0


def test_merge_summaries_is_associative(feed):
    a, b = feed.randomSplit([0.5, 0.5], seed=7)
    merged = feed_ops.merge_summaries(feed_ops.version_summaries(a), feed_ops.version_summaries(b))
    whole = feed_ops.version_summaries(feed)
    assert same_rows(rows_of(merged.collect()), rows_of(whole.collect()), ordered=False) is None
    assert merged.agg(F.sum("versions")).first()[0] == feed.count()


def test_published_rows_are_the_current_ones(spark, feed, scratch):
    src = os.path.join(scratch, "feed")
    write_parts(feed, src)
    job = fs.current_postings_job(fs.read_feed_stream(spark, src, 1), os.path.join(scratch, "job"))
    job.run_available()
    expected = rows_of(batch_answers(feed)["current_postings"].collect())
    assert same_rows(rows_of(job.publish().collect()), expected, ordered=False) is None


def test_named_jobs_go_on_by_themselves(spark, feed, scratch):
    """A later call reads only what has come since, also after a stop."""
    src = os.path.join(scratch, "posting_feed.parquet")
    staged = os.path.join(scratch, "staged")
    names = write_parts(feed, staged)
    os.makedirs(src)
    for part in (names[:2], names[2:], []):
        for name in part:
            os.link(os.path.join(staged, name), os.path.join(src, name))
        delivered = spark.read.parquet(src)
        expected = rows_of(batch_answers(delivered)["jobs_per_company"].collect())
        assert same_rows(rows_of(fs.stream_jobs_per_company(spark, scratch).collect()), expected, ordered=False) is None
        expected = rows_of(feed_ops.posting_periods(feed_ops.scraped_versions(delivered)).collect())
        assert same_rows(rows_of(fs.posting_history(spark, scratch).collect()), expected, ordered=False) is None
