"""Named batch jobs over the scraper feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import changes, feed as feed_ops
from jobscope.sources.tables import FEED, read_table


def feed_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered batch: size, postings, redelivered copies, incomplete and
    late rows."""
    return feed_ops.batch_audit(read_table(spark, folder, FEED))


def skill_trend_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each skill phrase per day of scraping, over clean feed
    postings."""
    return feed_ops.skill_trend(read_table(spark, folder, FEED))


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's rankings of companies, titles, locations and skills beside
    those of the month before."""
    return changes.report_changes(read_table(spark, folder, FEED))


_PHRASES_SQL = r"""regexp_split_to_array(
  nullif(regexp_replace(Skills, '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r,]*$', ''), ''),
  '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*')"""

REPORT_CHANGES_SQL = f"""
WITH postings AS (
  SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', scraped_at)) AS DATE) AS month,
         Title, Company, Location, Type, Level, YearsExp, Country, Skills
  FROM posting_feed
  WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL AND Type IS NOT NULL
    AND Level IS NOT NULL AND YearsExp IS NOT NULL AND Country IS NOT NULL AND Skills IS NOT NULL
), items AS (
  SELECT month, 'companies' AS section, Company AS item FROM postings
  UNION ALL SELECT month, 'titles', Title FROM postings
  UNION ALL SELECT month, 'locations', Location FROM postings
  UNION ALL SELECT month, 'skills', unnest({_PHRASES_SQL}) FROM postings
), ranked AS (
  SELECT month, section, item, count(*) AS n, rank() OVER (PARTITION BY month, section ORDER BY count(*) DESC) AS rank
  FROM items GROUP BY month, section, item
), earlier AS (
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, section, item, n, rank FROM ranked
  WHERE month + INTERVAL 1 MONTH IN (SELECT month FROM postings)
)
SELECT month, section, item, coalesce(r.n, 0) AS n, r.rank, coalesce(e.n, 0) AS n_before, e.rank AS rank_before
FROM ranked r FULL JOIN earlier e USING (month, section, item)
"""

FEED_BATCH_AUDIT_SQL = """
SELECT batch_id, max(received_at) AS received_at, count(*) AS rows,
       count(DISTINCT posting_id) AS postings,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM posting_feed d WHERE d.batch_id = f.batch_id)) AS copies,
       count(*) FILTER (WHERE Title IS NULL OR Company IS NULL OR Location IS NULL OR Type IS NULL
                        OR Level IS NULL OR YearsExp IS NULL OR Country IS NULL OR Skills IS NULL) AS incomplete,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(scraped_at) > 172800000000) AS late
FROM posting_feed f GROUP BY batch_id ORDER BY batch_id
"""
