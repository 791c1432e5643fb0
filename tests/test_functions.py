"""Column functions on single cells, including odd inputs."""

import pytest
from pyspark.sql import functions as F

from jobscope.functions import min_years, shorten, skill_phrases, skill_words
from jobscope.functions.numeric import decimal_value

MIN_YEARS = {
    "1-3 years": 1, "10+ years": 10, "7 years": 7, "007": 7, "null years": 0,
    "1.5 years": 1, ".5 years": 0, "NULL years": None, "about two": None,
    " 3 years": None, "-3": None, "1e2": None, "99999999999": None,
    "3 to 5 years": 3, "1-3 Yrs": 1, "2147483647 years": 2147483647,
    "2147483648": None, "5.": 5, ".": 0, "": None, "null": 0, "1..2": None,
    "٣ years": None, "0000000000000000000000012 yrs": 12, "\n": None, "5\n": None,
    "5\n years": None, "7\t": None,
}

PHRASES = {
    "a, a, b": ["a", "a", "b"], "a, b,": ["a", "b"], "a,,b": ["a", "", "b"],
    ",a": ["", "a"], ",": [], "a, , ": ["a"], " a , b ": [" a", "b "], "": [],
    "a\t,\tb": ["a", "b"], "a ,b": ["a ", "b"], "a ;, b": ["a ;", "b"],
    "SQL": ["SQL"], "   ": ["   "], "a,\n": ["a"], "x\x0b,\x0by": ["x", "y"],
}

WORDS = {
    "SQL, Power BI": ["sql,", "power", "bi"], "a  b": ["a", "b"], "a\tb": ["a\tb"],
    " ": [], "": [], "İSTANBUL": ["i̇stanbul"], "ΟΔΟΣ ΑΣ": ["οδος", "ας"],
}


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", list(MIN_YEARS.items()))
def test_min_years(spark, text, expected):
    assert _one(spark, text, min_years) == expected


@pytest.mark.parametrize("text,expected", list(PHRASES.items()))
def test_skill_phrases(spark, text, expected):
    assert _one(spark, text, skill_phrases) == expected


@pytest.mark.parametrize("text,expected", list(WORDS.items()))
def test_skill_words(spark, text, expected):
    assert _one(spark, text, skill_words) == expected


def test_null_cells(spark):
    assert _one(spark, None, skill_phrases) is None
    assert _one(spark, None, min_years) is None
    assert _one(spark, None, lambda c: shorten(c, 10)) is None


@pytest.mark.parametrize(
    "text,expected",
    [("short", "short"), ("exactly10!", "exactly10!"), ("eleven char", "eleven ..."),
     ("ÇÇÇÇÇÇÇÇÇÇÇ", "ÇÇÇÇÇÇÇ..."), ("", ""), ("\U0001F600" * 10, "\U0001F600" * 10),
     ("\U0001F600" * 11, "\U0001F600" * 7 + "...")],
)
def test_shorten(spark, text, expected):
    assert _one(spark, text, lambda c: shorten(c, 10)) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("10", 10.0), (" 2.5 ", 2.5), ("-3e2", -300.0), (".5", 0.5), ("5.", 5.0),
     ("abc", None), ("NaN", None), ("Infinity", None), ("1d", None), ("0x10", None),
     ("1e", None), ("+", None), ("", None)],
)
def test_decimal_value(spark, text, expected):
    assert _one(spark, text, decimal_value) == expected


def test_skill_occurrences_counts_repeats_exactly(spark):
    from jobscope.operators.skills import skill_occurrences

    df = spark.createDataFrame([("SQL, sql, SQL",), ("a,SQL ,b",), ("",), (" SQL",), ("SQL,",)], "Skills string")
    assert skill_occurrences(df, "SQL").first().n == 4
    assert skill_occurrences(df, " SQL").first().n == 1
    assert skill_occurrences(df, "nothing").first().n == 0
