"""The pages: each table with the figures printed above it."""

import pytest
from pyspark.sql import functions as F

from sample_data import data_dir
from jobscope.operators import cleaning, frequency, skills
from jobscope.plans import pages
from jobscope.sources import read_postings


@pytest.fixture(scope="module")
def raw(spark):
    return read_postings(spark, data_dir("odd"))


@pytest.mark.parametrize(
    "page,key,label",
    [(pages.count_jobs_page, "Company", "companies"), (pages.job_title_page, "Title", "titles"),
     (pages.areas_page, "Location", "locations")],
)
def test_ranking_pages(raw, page, key, label):
    p = page(raw)
    clean = cleaning.clean_rows(raw)
    ranking = [tuple(r) for r in frequency.ranked(frequency.value_counts(clean, key), key).collect()]
    assert [tuple(r) for r in p.rows.collect()] == ranking[:5]
    assert p.figures.first()[label] == len(ranking)


def test_skills_page(raw):
    p = pages.skills_page(raw)
    clean = cleaning.clean_rows(raw)
    assert p.figures.first().words == skills.skill_vocabulary_size(clean).first().n
    assert p.rows.count() == 10


def test_experience_page(raw):
    p = pages.experience_page(raw)
    figures = p.figures.first()
    assert figures.rows == cleaning.clean_rows(raw).count()
    assert figures.unreadable == p.rows.where(F.col("YearsExp").isNull()).count()
    assert dict(p.rows.dtypes)["YearsExp"] == "int"


def test_structure_page(raw):
    p = pages.show_structure_page(raw)
    assert [r.column_name for r in p.figures.orderBy("ordinal").collect()] == raw.columns
    assert p.rows.count() == len(raw.columns)


def test_clean_data_page(raw):
    assert pages.clean_data_page(raw).rows.first().n == cleaning.clean_rows(raw).count()
