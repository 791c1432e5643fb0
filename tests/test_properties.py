"""Laws the jobs must keep, and the order of ordered results."""

import pytest
from pyspark.sql import functions as F

from sample_data import data_dir
from jobscope.operators import cleaning, frequency, skills
from jobscope.plans import pages, postings
from jobscope.sources import read_postings

SAMPLES = ["sf0.001", "odd"]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(params=SAMPLES)
def raw(request, spark):
    return read_postings(spark, data_dir(request.param))


def test_cleaning_is_idempotent(raw):
    clean = cleaning.clean_rows(raw)
    assert sorted(rows(clean), key=repr) == sorted(rows(cleaning.clean_rows(clean)), key=repr)


def test_clean_rows_have_no_nulls_or_repeats(raw):
    clean = cleaning.clean_rows(raw)
    n = clean.count()
    assert clean.dropna().count() == n
    assert clean.distinct().count() == n


@pytest.mark.parametrize("keep", [["Skills"], ["Company", "Skills"]])
def test_clean_rows_of_some_columns(raw, keep):
    some = cleaning.clean_rows(raw, *keep)
    assert some.columns == keep
    assert sorted(rows(some)) == sorted(rows(cleaning.clean_rows(raw).select(*keep)))


def test_clean_rows_of_some_columns_compares_the_others_exactly(spark):
    others = [("a", "b"), ("a", "b"), ("a\\", "b"), ("a", "\\b"), ("a\\,", "b"), ("a", ",b"), ("a,", "b"), ("", "a\\,b"), ("a\\,b", ""), ("", ""), ("A", "b"), (None, "b")]
    df = spark.createDataFrame([(x, "k", y) for x, y in others], "x string, k string, y string")
    assert rows(cleaning.clean_rows(df, "k")) == [("k",)] * 10


def test_counts_agree(raw):
    before, after = rows(cleaning.clean_counts(raw))[0]
    assert before == raw.count()
    assert after == cleaning.clean_rows(raw).count()
    dups = cleaning.duplicate_row_groups(raw).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert before - raw.distinct().count() == dups


@pytest.mark.parametrize("key", ["Company", "Title", "Location", "Level", "Type", "Country"])
def test_ranking_sums_and_order(raw, key):
    clean = cleaning.clean_rows(raw)
    ranking = rows(frequency.ranked(frequency.value_counts(clean, key), key))
    assert sum(n for _, n in ranking) == clean.count()
    assert ranking == sorted(ranking, key=lambda r: (-r[1], r[0].encode("utf-8")))
    top = rows(frequency.top_k(frequency.value_counts(clean, key), key, 10))
    assert top == ranking[:10]


def test_pie_shares(raw):
    pie = rows(pages.company_pie_chart(raw).rows)
    assert abs(sum(s for _, _, s in pie) - 1.0) < 1e-9
    assert [r[:2] for r in pie] == rows(pages.bar_chart(raw, "Company").rows)


def test_share_of_all(spark):
    got = rows(postings.company_share_all(spark, data_dir("sf0.001")))
    assert abs(sum(r[2] for r in got) - 1.0) < 1e-9
    assert got == sorted(got, key=lambda r: (-r[1], r[0].encode("utf-8")))


def test_repartitioning_changes_nothing(raw):
    clean = cleaning.clean_rows(raw)
    a = rows(frequency.ranked(skills.skill_phrase_counts(clean), "skill"))
    b = rows(frequency.ranked(skills.skill_phrase_counts(clean.repartition(13)), "skill"))
    assert a == b


def test_phrase_counts_law(raw):
    clean = cleaning.clean_rows(raw)
    total = skills.explode_phrases(clean).count()
    assert skills.skill_phrase_counts(clean).agg(F.sum("n")).first()[0] == total
    per_company = skills.skill_phrase_counts(clean, "Skills", "Company")
    assert per_company.agg(F.sum("n")).first()[0] == total


def test_top_k_per_group_ranks(raw):
    clean = cleaning.clean_rows(raw)
    counts = frequency.value_counts(clean, ["Location", "Title"])
    top = rows(frequency.top_k_per_group(counts, "Location", "Title", 3))
    by_loc = {}
    for loc, title, n, rank in top:
        by_loc.setdefault(loc, []).append((rank, -n, title))
    for ranks in by_loc.values():
        ranks.sort()
        assert [r[0] for r in ranks] == list(range(1, len(ranks) + 1))
        assert [(r[1], r[2].encode()) for r in ranks] == sorted((r[1], r[2].encode()) for r in ranks)


def test_ordered_outputs(spark):
    folder = data_dir("sf0.001")
    hist = rows(postings.experience_histogram(spark, folder))
    assert hist[0][0] is None or all(h[0] is not None for h in hist)
    keys = [h[0] for h in hist if h[0] is not None]
    assert keys == sorted(keys)
    phr = rows(postings.phrases_per_posting_histogram(spark, folder))
    assert [p[0] for p in phr] == sorted(p[0] for p in phr)


def test_approx_cardinality_within_ten_percent(raw):
    clean = cleaning.clean_rows(raw)
    cols = {"companies": "Company", "titles": "Title", "locations": "Location"}
    exact = rows(frequency.distinct_counts(clean, cols))[0]
    approx = rows(frequency.approx_distinct_counts(clean, cols))[0]
    for e, a in zip(exact, approx):
        assert abs(a - e) <= 0.1 * e


def test_show_data_page_rows_come_from_the_table(raw):
    page = pages.show_data_page(raw)
    shown = rows(page.rows)
    assert len(shown) == min(10, raw.count())
    assert rows(page.figures) == [(raw.count(),)]


def test_approx_quartiles_rank_error(spark):
    # One numeric column: the approximate quartiles are within the rank error.
    df = spark.range(0, 20001).select(F.col("id").cast("string").alias("v"))
    got = rows(pages.show_summary_page(df).rows)[0]
    m = 20001
    for p, value in zip((0.25, 0.5, 0.75), got[6:9]):
        exact_rank = -(-p * m // 1)
        assert abs((value + 1) - exact_rank) <= 0.0001 * m + 1


def test_show_data_page_rows_are_shortened_table_rows(raw):
    from collections import Counter

    from jobscope.functions.text import shorten

    shown = Counter(rows(pages.show_data_page(raw).rows))
    table = Counter(rows(raw.select(*[shorten(F.col(c), 10).alias(c) for c in raw.columns])))
    assert all(table[r] >= n for r, n in shown.items())
