"""Experience requirements turned into integer minimum years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.experience import min_years
from jobscope.operators.frequency import value_counts


def leading_token(df: DataFrame, years: str = "YearsExp") -> DataFrame:
    """``years`` replaced by its text before the first '-', '+' or space."""
    return df.withColumn(years, F.regexp_extract(F.col(years), r"^[^-+ ]*", 0))


def years_experience(df: DataFrame, years: str = "YearsExp") -> DataFrame:
    """All columns, ``years`` replaced in place by the integer minimum years
    (null where the text does not start with a number).  Rows are kept."""
    return df.withColumn(years, min_years(years))


def experience_histogram(df: DataFrame, years: str = "YearsExp") -> DataFrame:
    """Postings per minimum-years value (``min_years``, ``postings``), null
    being one value, ordered by ``min_years`` with null first."""
    tagged = df.select(min_years(years).alias("min_years"))
    return value_counts(tagged, "min_years", "postings").orderBy(
        F.col("min_years").asc_nulls_first()
    )


def experience_by(df: DataFrame, group: str, years: str = "YearsExp") -> DataFrame:
    """Per value of ``group``: postings ``n``, ``known`` (years not null) and
    the least, greatest and mean minimum years."""
    y = min_years(years)
    return (
        df.select(F.col(group), y.alias("__y"))
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("__y").alias("known"),
            F.min("__y").alias("min_years"),
            F.max("__y").alias("max_years"),
            F.avg("__y").alias("avg_years"),
        )
    )
