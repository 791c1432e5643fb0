"""How each month's rankings differ from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.text import skill_phrases
from jobscope.operators.feed import complete, utc_day
from jobscope.schema import POSTING_COLUMNS
from jobscope.session import use_checkpoint_root

SECTIONS = {"companies": "Company", "titles": "Title", "locations": "Location"}
_KEY = ("month", "section", "item")


def monthly_counts(feed: DataFrame) -> DataFrame:
    """``n`` per UTC month of scraping, section and item.

    A month's postings are its complete ones, equal ones counted once.  The
    section ``skills`` counts every occurrence of a phrase.
    """
    month = F.trunc(utc_day("scraped_at"), "month").alias("month")
    postings = feed.where(complete()).select(month, *POSTING_COLUMNS).dropDuplicates()
    named = [F.array(F.struct(F.lit(section).alias("section"), F.col(column).alias("item"))) for section, column in SECTIONS.items()]
    phrases = F.transform(skill_phrases("Skills"), lambda p: F.struct(F.lit("skills").alias("section"), p.alias("item")))
    return postings.select("month", F.inline(F.concat(*named, phrases))).groupBy(*_KEY).agg(F.count("*").alias("n"))


def with_shared_ranks(counts: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 plus the items of the same month and section with a greater ``n``.

    Ranks are worked out over the distinct values of ``n``, which are few
    however many items there are.
    """
    sizes = counts.groupBy("month", "section", "n").agg(F.count("*").alias("items"))
    above = Window.partitionBy("month", "section").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("month", "section", "n", (F.coalesce(F.sum("items").over(above), F.lit(0)) + 1).alias("rank"))
    return counts.join(ranks, ["month", "section", "n"]).select(*_KEY, "n", "rank")


def report_changes(feed: DataFrame) -> DataFrame:
    """Counts and ranks of each month beside those of the calendar month before.

    One row per month with postings, section, and item found in either month;
    where an item is absent, its count is 0 and its rank null.
    """
    use_checkpoint_root(feed.sparkSession)
    ranked = with_shared_ranks(monthly_counts(feed).checkpoint()).checkpoint()
    before = ranked.select(F.add_months("month", 1).alias("month"), "section", "item", F.col("n").alias("n_before"), F.col("rank").alias("rank_before"))
    both = ranked.join(before.join(ranked.select("month").distinct(), "month", "left_semi"), list(_KEY), "full")
    return both.select(*_KEY, F.coalesce("n", F.lit(0)).alias("n"), "rank", F.coalesce("n_before", F.lit(0)).alias("n_before"), "rank_before")
