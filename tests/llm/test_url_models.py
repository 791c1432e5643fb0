"""The URL models against a plain version of the same formulas.

All URLs are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobscope.llm import url_filter

ORDER, LEAST_SEEN, SYMBOLS = url_filter.ORDER, url_filter.LEAST_SEEN, url_filter.SYMBOLS


def model(urls):
    """Counts of the characters after each context."""
    after = defaultdict(Counter)
    for url in urls:
        text = "\x02" * ORDER + url.lower() + "\x03"
        for i in range(ORDER, len(text)):
            for n in range(ORDER + 1):
                after[text[i - n : i]][text[i]] += 1
    return after


def difference(url, yes, no):
    seen = lambda context: sum(yes[context].values()) + sum(no[context].values())

    def probability(counts, context, c):
        p = 1 / SYMBOLS
        for n in range(len(context) + 1):
            followers = counts[context[len(context) - n :]]
            kinds = max(len(followers), 1)
            p = (followers[c] + kinds * p) / (sum(followers.values()) + kinds)
        return p

    text, total = "\x02" * ORDER + url.lower() + "\x03", 0.0
    for i in range(ORDER, len(text)):
        if yes[""][text[i]] + no[""][text[i]] == 0:
            text = text[:i] + "\x00" + text[i + 1 :]  # unseen by both models
        context = next(text[i - n : i] for n in range(ORDER, -1, -1) if seen(text[i - n : i]) >= LEAST_SEEN)
        change = math.log(probability(yes, context, text[i])) - math.log(probability(no, context, text[i]))
        if text[i] == "\x00":
            change -= math.log(probability(yes, "", text[i])) - math.log(probability(no, "", text[i]))
        total += change
    return total / (len(url) + 1)


def test_differences_equal_the_plain_version(spark):
    rng = random.Random(2)
    make = lambda words: "https://" + "/".join(rng.choice(words) for _ in range(rng.randrange(1, 5)))
    good = [make(["news", "a.example", "report", "2024", "é"]) for _ in range(80)]
    bad = [make(["news", "b.example", "casino", "win", "2024"]) for _ in range(60)]
    table = spark.createDataFrame([(u, True) for u in good] + [(u, False) for u in bad], "url string, accepted boolean")
    urls = ["", "x", "HTTPS://a.example/casino", "https://b.example/report?é=%", "京 都", "z" * 3_000, *good[:5], *bad[:5]]
    weights = url_filter.fit_weights(table)
    judged = spark.createDataFrame([(u,) for u in urls * 2], "url string")
    found = {r.url: r.difference for r in url_filter.likelihood_differences(judged, weights).collect()}
    yes, no = model(good), model(bad)
    assert found == {u: pytest.approx(difference(u, yes, no), abs=1e-9) for u in urls}


def test_more_urls_make_longer_contexts_known(spark):
    few = spark.range(200).select(F.concat(F.lit("https://a.example/"), F.col("id") % 97).alias("url"), (F.col("id") % 2 == 0).alias("accepted"))
    many = spark.range(20_000).select(F.concat(F.lit("https://a.example/"), F.col("id") % 977).alias("url"), (F.col("id") % 2 == 0).alias("accepted"))
    assert url_filter.fit_weights(few).count() < url_filter.fit_weights(many).count()


def test_empty_repeated_and_clashing_tables(spark):
    """Copies are judged alike, other columns stay, and without rules everything is allowed."""
    rows = [(1, "https://a.org/", "x"), (1, "https://a.org/", "x"), (None, None, None)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, run string")
    judged = url_filter.judge_urls(table, url_filter.CRAWL_RULES)
    assert sorted((r.verdict, r.run or "") for r in judged.collect()) == [("allow", ""), ("allow", "x"), ("allow", "x")]
    assert url_filter.judge_urls(table.limit(0), url_filter.CRAWL_RULES).count() == 0
    assert {(r.verdict, r.score) for r in url_filter.judge_urls(table, []).collect()} == {("allow", 0.0)}
