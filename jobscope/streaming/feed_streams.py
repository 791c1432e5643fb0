"""Running aggregates over the scraper feed, kept current as batches arrive.

The feed is read with Structured Streaming from Parquet files as they land.
Every job is a stateful aggregation whose state lives in the checkpoint
(recommended: the RocksDB state store for large state); its update-mode
output goes to an :class:`UpdatedRows` table.  A stopped job restarts from
its checkpoint: finished micro-batches are not read again and an unfinished
one is replayed, so no row is lost or counted twice.  The table of updates
grows with every micro-batch; :meth:`StreamJob.publish` writes the current
rows as a table of their own for readers.
Results do not depend on arrival order or on how rows are cut into
micro-batches, since no watermark drops rows.
"""

from __future__ import annotations

import hashlib
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from jobscope.operators import feed as feed_ops
from jobscope.operators.cleaning import clean_rows
from jobscope.operators.skills import lowercase_tokens
from jobscope.schema import POSTING_COLUMNS
from jobscope.plans.publish import publish
from jobscope.session import job_folder
from jobscope.sources.tables import FEED, table_path
from jobscope.files import is_directory
from jobscope.streaming.history import PostingHistory
from jobscope.streaming.sinks import UpdatedRows

FEED_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("posting_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("scraped_at", TimestampType()),
        *[StructField(c, StringType()) for c in POSTING_COLUMNS],
    ]
)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of the Parquet files under ``path`` (a folder, or
    a single file, watched by name in its folder)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def clean_feed_postings(feed: DataFrame) -> DataFrame:
    """Complete feed postings (eight columns), each distinct one once.  In a
    stream the de-duplication keeps every distinct posting in its state."""
    return clean_rows(feed_ops.feed_postings(feed))


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@dataclass(frozen=True)
class StreamJob:
    """A streaming aggregation, the key of its output rows and its folders."""

    name: str
    plan: DataFrame
    keys: tuple[str, ...]
    folder: str

    @property
    def table(self) -> UpdatedRows:
        return UpdatedRows(posixpath.join(self.folder, "updates"), self.keys)

    @property
    def checkpoint(self) -> str:
        return posixpath.join(self.folder, "checkpoint")

    def start(self, trigger: dict | None = None) -> StreamingQuery:
        """Starts the job; ``trigger`` as for ``DataStreamWriter.trigger``
        (default: process what is available, then stop)."""
        writer = (
            self.plan.writeStream.queryName(f"{self.name}@{self.folder}")
            .outputMode("update")
            .foreachBatch(self.table.write_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def run_available(self) -> None:
        """Processes every row available now, then returns."""
        _finish(self.start())

    def result(self) -> DataFrame:
        spark = self.plan.sparkSession
        return self.table.read(spark, self.plan.schema)

    def publish(self) -> DataFrame:
        """Writes the current rows as a new version of the table ``current``; returns it."""
        return publish(self.result(), posixpath.join(self.folder, "current"))


def jobs_per_company_job(feed: DataFrame, folder: str) -> StreamJob:
    plan = clean_feed_postings(feed).groupBy("Company").agg(F.count(F.lit(1)).alias("n"))
    return StreamJob("jobs_per_company", plan, ("Company",), folder)


def skill_word_counts_job(feed: DataFrame, folder: str) -> StreamJob:
    words = lowercase_tokens(clean_feed_postings(feed))
    plan = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return StreamJob("skill_word_counts", plan, ("word",), folder)


def delivered_rows_job(feed: DataFrame, folder: str) -> StreamJob:
    plan = feed.agg(F.count(F.lit(1)).alias("rows_before"))
    return StreamJob("delivered_rows", plan, (), folder)


def clean_rows_job(feed: DataFrame, folder: str) -> StreamJob:
    plan = clean_feed_postings(feed).agg(F.count(F.lit(1)).alias("rows_after"))
    return StreamJob("clean_feed_rows", plan, (), folder)


def current_postings_job(feed: DataFrame, folder: str) -> StreamJob:
    plan = feed_ops.version_summaries(feed)
    return StreamJob("current_postings", plan, ("posting_id",), folder)


def posting_days_job(feed: DataFrame, folder: str) -> StreamJob:
    plan = feed_ops.posting_days(feed)
    return StreamJob("posting_days", plan, ("day", "posting_id"), folder)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_stream(spark, table_path(folder, FEED))


def _progress_folder(spark: SparkSession, folder: str, name: str, state: str | None) -> str:
    """Where a named job keeps its progress over the feed in ``folder``: under
    ``state``, or in a folder of the feed's own under the checkpoint root."""
    if state:
        return posixpath.join(state, name)
    feed = hashlib.sha256(table_path(folder, FEED).encode()).hexdigest()[:16]
    return job_folder(spark, "streams", feed, name)


def _run(job_factory, spark: SparkSession, folder: str, name: str, state: str | None) -> DataFrame:
    """Runs a job over what is available and returns its table.

    A later run goes on where the last one stopped, finished or not.
    """
    job = job_factory(_feed(spark, folder), _progress_folder(spark, folder, name, state))
    job.run_available()
    return job.result()


def stream_jobs_per_company(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Company ranking of clean feed postings (Company, n), as maintained by
    the stream after every available batch is read."""
    return _run(jobs_per_company_job, spark, folder, "stream_jobs_per_company", state)


def stream_skill_word_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Skill word counts over clean feed postings (word, n), as maintained by
    the stream."""
    return _run(skill_word_counts_job, spark, folder, "stream_skill_word_counts", state)


def stream_clean_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Delivered feed rows and clean feed postings, as two running counts."""
    before = _run(delivered_rows_job, spark, folder, "stream_delivered_rows", state)
    after = _run(clean_rows_job, spark, folder, "stream_clean_feed_rows", state)
    total = F.coalesce(before.agg(F.max("rows_before")).scalar(), F.lit(0)).cast("bigint")
    clean = F.coalesce(after.agg(F.max("rows_after")).scalar(), F.lit(0)).cast("bigint")
    return spark.range(1).select(total.alias("rows_before"), clean.alias("rows_after"))


def current_postings(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The latest version of each posting, merged batch by batch."""
    summaries = _run(current_postings_job, spark, folder, "current_postings", state)
    return feed_ops.current_postings(summaries)


def daily_scraped_postings(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Per UTC day of scraping: distinct postings and rows not delivered late,
    and late rows."""
    days = _run(posting_days_job, spark, folder, "daily_scraped_postings", state)
    return feed_ops.daily_postings(days)


def posting_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Every state each posting went through, with the period it held, merged
    batch by batch."""
    history = PostingHistory(_progress_folder(spark, folder, "posting_history", state))
    _finish(history.start(_feed(spark, folder)))
    return history.read(spark)


# DuckDB statements: the same results computed in one pass over the whole feed.

_CLEAN_FEED_SQL = """
SELECT DISTINCT Title, Company, Location, Type, Level, YearsExp, Country, Skills FROM posting_feed
WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL
  AND Type IS NOT NULL AND Level IS NOT NULL AND YearsExp IS NOT NULL
  AND Country IS NOT NULL AND Skills IS NOT NULL
"""

STREAM_JOBS_PER_COMPANY_SQL = f"SELECT Company, count(*) AS n FROM ({_CLEAN_FEED_SQL}) GROUP BY Company"

STREAM_SKILL_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(lower(Skills), ' ')) AS word FROM ({_CLEAN_FEED_SQL})
) WHERE word <> '' GROUP BY word
"""

STREAM_CLEAN_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM posting_feed) AS rows_before,
       (SELECT count(*) FROM ({_CLEAN_FEED_SQL})) AS rows_after
"""

CURRENT_POSTINGS_SQL = """
SELECT posting_id, scraped_at, Title, Company, Location, Type, Level, YearsExp, Country, Skills, versions
FROM (
  SELECT *, count(*) OVER (PARTITION BY posting_id) AS versions,
         row_number() OVER (
           PARTITION BY posting_id
           ORDER BY scraped_at DESC, received_at DESC, batch_id DESC, Title DESC NULLS LAST,
                    Company DESC NULLS LAST, Location DESC NULLS LAST, Type DESC NULLS LAST,
                    Level DESC NULLS LAST, YearsExp DESC NULLS LAST, Country DESC NULLS LAST,
                    Skills DESC NULLS LAST) AS k
  FROM posting_feed
) WHERE k = 1
"""

DAILY_SCRAPED_POSTINGS_SQL = """
SELECT day, count(DISTINCT CASE WHEN NOT late THEN posting_id END) AS postings,
       count(*) FILTER (WHERE NOT late) AS rows, count(*) FILTER (WHERE late) AS late_rows
FROM (
  SELECT posting_id, CAST(timezone('UTC', scraped_at) AS DATE) AS day,
         epoch_us(received_at) - epoch_us(scraped_at) > 172800000000 AS late
  FROM posting_feed
) GROUP BY day ORDER BY day
"""

POSTING_HISTORY_SQL = """
WITH scraped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY posting_id, scraped_at
        ORDER BY received_at DESC, batch_id DESC, Title DESC NULLS LAST, Company DESC NULLS LAST,
                 Location DESC NULLS LAST, Type DESC NULLS LAST, Level DESC NULLS LAST,
                 YearsExp DESC NULLS LAST, Country DESC NULLS LAST, Skills DESC NULLS LAST) AS k
    FROM posting_feed
  ) WHERE k = 1
), compared AS (
  SELECT *, row_number() OVER w AS place,
         lag([Title, Company, Location, Type, Level, YearsExp, Country, Skills]) OVER w AS before
  FROM scraped WINDOW w AS (PARTITION BY posting_id ORDER BY scraped_at)
)
SELECT posting_id, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY posting_id ORDER BY scraped_at) AS valid_to,
       Title, Company, Location, Type, Level, YearsExp, Country, Skills
FROM compared
WHERE place = 1 OR [Title, Company, Location, Type, Level, YearsExp, Country, Skills] IS DISTINCT FROM before
"""
