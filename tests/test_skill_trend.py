"""Skill phrases per day of scraping, on rows written by hand."""

from datetime import date, datetime, timezone

from jobscope.operators.feed import skill_trend
from jobscope.schema import POSTING_COLUMNS


def test_each_posting_counts_once_a_day(spark):
    def row(posting_id, day, hour, skills, title="Clerk"):
        return (posting_id, datetime(2026, 3, day, hour, tzinfo=timezone.utc), title, *["x"] * 6, skills)

    rows = [
        row(1, 1, 0, "SQL, sql, SQL"),
        row(1, 1, 23, "SQL, sql, SQL"),  # scraped again that day
        row(2, 1, 5, "SQL, sql, SQL"),  # another id, same posting
        row(1, 2, 0, "SQL, sql, SQL"),
        row(3, 2, 1, "SQL,"),
        row(4, 2, 1, "SQL", title=None),
    ]
    schema = "posting_id bigint, scraped_at timestamp, " + ", ".join(f"{c} string" for c in POSTING_COLUMNS)
    found = {(r.day, r.skill): r.n for r in skill_trend(spark.createDataFrame(rows, schema)).collect()}
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    assert found == {(first, "SQL"): 2, (first, "sql"): 1, (second, "SQL"): 3, (second, "sql"): 1}
