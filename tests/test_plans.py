"""Physical plans: top-k without a global sort, filters in the scan, no
Python in any plan, per-task limits before window shuffles."""

import pytest

from sample_data import data_dir
from jobscope.plans import postings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark):
    p = plan(postings.company_pie_chart(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_null_filter_is_pushed_into_scan(spark):
    df = postings.drop_null_rows(spark, data_dir("sf0.001"))
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(Title)" in p


def test_top_per_group_limits_before_shuffle(spark):
    p = plan(postings.top_titles_per_location(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize(
    "job",
    [postings.skill_word_counts, postings.skill_pair_counts, postings.years_experience,
     postings.summary_stats, postings.explode_phrases, postings.column_profile],
)
def test_no_python_in_plans(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_skill_count_prunes_columns(spark):
    from jobscope.operators import skills
    from jobscope.sources import read_postings

    df = skills.skill_word_counts(read_postings(spark, data_dir("sf0.001")))
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<Skills:string>" in p


def test_rankings_aggregate_map_side(spark):
    p = plan(postings.jobs_per_company(spark, data_dir("sf0.001")))
    assert "partial_count(1)" in p
    # De-duplication also runs a partial aggregate before its shuffle.
    assert p.count("HashAggregate(keys=[") >= 4


def test_approximate_counts_use_sketches(spark):
    p = plan(postings.approx_group_cardinality(spark, data_dir("sf0.001")))
    assert "hll_sketch_agg" in p and "count(distinct" not in p.lower()


def test_pair_counts_shuffle_lists_as_text(spark):
    p = plan(postings.skill_pair_counts(spark, data_dir("sf0.001")))
    _, lists, rows = p.rsplit("Exchange", 2)
    assert "array_join(slice(" in lists
    # Phrases are cut only once rows are de-duplicated.
    assert "Contains(Skills" in rows and "regexp_replace" not in rows


@pytest.mark.parametrize(
    "job, keys",
    [(postings.skill_pair_counts, ["Skills", "_others"]), (postings.skills_per_company, ["Company", "Skills", "_others"])],
)
def test_skill_counts_shuffle_compared_columns_as_one(spark, job, keys):
    rows = plan(job(spark, data_dir("sf0.001"))).rsplit("Exchange hashpartitioning(", 1)[1].split(")")[0]
    assert [part.split("#")[0] for part in rows.split(", ")[:-1]] == keys
