"""Validity periods of scraped postings: laws and a plain version.  All rows are made up."""

import datetime
import os
import random

from jobscope.operators.feed import current_postings, version_summaries
from jobscope.schema import POSTING_COLUMNS
from jobscope.streaming.feed_streams import FEED_SCHEMA
from jobscope.streaming.history import PostingHistory

DAY = datetime.datetime(2026, 3, 1)


def feed_row(batch, posting, received, scraped, title, skills="a, b"):
    cells = {c: "x" for c in POSTING_COLUMNS} | {"Title": title, "Skills": skills}
    return (batch, posting, DAY + datetime.timedelta(hours=received), DAY + datetime.timedelta(hours=scraped), *cells.values())


def plain_periods(rows):
    low = lambda cells: tuple((c is not None, c or "") for c in cells)
    versions = {}
    for row in rows:
        key, rank = (row[1], row[3]), (row[2], row[0], low(row[4:]))
        if key not in versions or rank > versions[key][0]:
            versions[key] = rank, row[4:]
    periods = []
    for (posting, scraped), (_, cells) in sorted(versions.items()):
        if periods and periods[-1][0] == posting:
            if periods[-1][3:] == cells:
                continue
            periods[-1] = (*periods[-1][:2], scraped, *periods[-1][3:])
        periods.append((posting, scraped, None, *cells))
    return periods


def collected(df):
    return sorted(map(tuple, df.collect()), key=lambda r: r[:2])


def test_late_rows_correct_stored_periods(spark, scratch):
    history = PostingHistory(os.path.join(scratch, "late"))
    merge = lambda epoch, *rows: history.merge(spark.createDataFrame(rows, FEED_SCHEMA), epoch)
    assert history.read(spark).count() == 0
    merge(0, feed_row(1, 7, 5, 4, "A"), feed_row(1, 7, 9, 8, "A"), feed_row(1, 8, 9, 8, None))
    assert [(r[0], r[2], r[3]) for r in collected(history.read(spark))] == [(7, None, "A"), (8, None, None)]
    late = feed_row(2, 7, 20, 6, "B")
    for epoch in (1, 1, 2):  # run again after a failure, then delivered again
        merge(epoch, late)
        hours = [((r[1] - DAY).seconds // 3600, r[3]) for r in collected(history.read(spark)) if r[0] == 7]
        assert hours == [(4, "A"), (6, "B"), (8, "A")]


def test_any_order_of_batches_gives_the_same_history(spark, scratch):
    rng = random.Random(1)
    rows = [feed_row(rng.randrange(5), rng.randrange(9), rng.randrange(30), rng.randrange(12), rng.choice(["A", "B", None]), rng.choice(["s", None])) for _ in range(300)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    expected = plain_periods(rows)
    for order in ([0, 1, 2, 3, 4], [3, 0, 4, 2, 1, 0]):
        history = PostingHistory(os.path.join(scratch, "".join(map(str, order))))
        for epoch, batch in enumerate(order):
            history.merge(feed.where(f"batch_id = {batch}"), epoch)
        assert collected(history.read(spark)) == expected
    # The open period holds the current version.
    current = {r.posting_id: tuple(r)[2:-1] for r in current_postings(version_summaries(feed)).collect()}
    assert current == {r[0]: r[3:] for r in expected if r[2] is None}
