"""A ten-row CSV with an exact duplicate, rows that differ only in an unused
column, a null only in that column, a quoted empty cell, keys differing in
case or spacing, and tied counts.  All values are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from jobscope.operators import cleaning, frequency, skills
from jobscope.sources import read_postings_csv

GOLDEN = """Title,Company,Location,YearsExp,Skills,Extra
Data Analyst,Acme,North,1-3 years,"SQL, Power BI",a
Data Analyst,Acme,North,1-3 years,"SQL, Power BI",a
Data Analyst,Acme,North,1-3 years,"SQL, Power BI",b
Engineer,Birch,South,5+ years,"Java,SQL",a
Engineer,Birch, South,null years,"sql ,  Java,",a
Designer,acme,East,1.5 years,"Figma,,UX",a
Clerk,Cedar,East,about two,Excel,a
Driver,,West,2 years,Driving,a
Cook,Dune,West,2 years,"",a
Nurse,Elm,West,2 years,Care,
"""


@pytest.fixture
def raw(spark, scratch):
    path = os.path.join(scratch, "golden.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(GOLDEN)
    return read_postings_csv(spark, path)


def rows(df):
    return [list(r) for r in df.collect()]


def test_clean_counts(raw):
    assert rows(cleaning.clean_counts(raw)) == [[10, 6]]


def test_cardinality(raw):
    clean = cleaning.clean_rows(raw)
    got = frequency.distinct_counts(clean, {"c": "Company", "t": "Title", "l": "Location"})
    assert rows(got) == [[4, 4, 4]]


@pytest.mark.parametrize(
    "key,expected",
    [
        ("Company", [["Acme", 2], ["Birch", 2], ["Cedar", 1], ["acme", 1]]),
        ("Title", [["Data Analyst", 2], ["Engineer", 2], ["Clerk", 1], ["Designer", 1]]),
        ("Location", [["East", 2], ["North", 2], [" South", 1], ["South", 1]]),
    ],
)
def test_rankings(raw, key, expected):
    clean = cleaning.clean_rows(raw)
    assert rows(frequency.ranked(frequency.value_counts(clean, key), key)) == expected


def test_ranked_skills(raw):
    clean = cleaning.clean_rows(raw)
    got = frequency.ranked(skills.skill_phrase_counts(clean), "skill")
    assert rows(got) == [
        ["SQL", 3], ["Java", 2], ["Power BI", 2], ["", 1], ["Excel", 1],
        ["Figma", 1], ["UX", 1], ["sql", 1],
    ]


def test_word_counts_and_vocabulary(raw):
    clean = cleaning.clean_rows(raw)
    got = frequency.ranked(skills.skill_word_counts(clean), "word")
    assert rows(got) == [
        ["bi", 2], ["power", 2], ["sql,", 2], [",", 1], ["excel", 1],
        ["figma,,ux", 1], ["java,", 1], ["java,sql", 1], ["sql", 1],
    ]
    assert rows(skills.skill_vocabulary_size(clean)) == [[9]]


def test_header_only_file(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Title,Company,Location,YearsExp,Skills\n")
    raw = read_postings_csv(spark, path)
    assert rows(cleaning.clean_counts(raw)) == [[0, 0]]
    assert rows(frequency.value_counts(cleaning.clean_rows(raw), "Company")) == []
    assert rows(skills.skill_vocabulary_size(raw)) == [[0]]
    assert rows(skills.skill_occurrences(raw, "SQL")) == [[0]]


def test_strings_stay_text(raw):
    # The CSV reader keeps every column a nullable string.
    assert all(f.dataType.simpleString() == "string" for f in raw.schema.fields)
    assert raw.where(F.col("YearsExp") == "null years").count() == 1
