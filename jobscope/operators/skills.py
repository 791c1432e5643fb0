"""Skill counting, by space-separated word and by comma-separated phrase.

Both tokenisers are JVM expressions over the Skills cell; tokens become rows
with ``explode`` and are counted with partial (map-side) aggregation, so no
list of skills is ever gathered on the driver or in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.experience import min_years
from jobscope.functions.text import skill_phrases
from jobscope.operators.frequency import value_counts


def explode_words(df: DataFrame, skills: str = "Skills") -> DataFrame:
    """One row per space-separated piece of the cell, empty pieces included."""
    return df.select(F.explode(F.split(F.col(skills), " ", -1)).alias("word"))


def lowercase_tokens(df: DataFrame, skills: str = "Skills") -> DataFrame:
    """One row per non-empty, lower-cased, space-separated word: ``word``.

    The same words as :func:`skill_words`, produced by a generator and a row
    filter, which stay in generated code (an array filter does not).
    """
    pieces = F.split(F.lower(F.col(skills)), " ", -1)
    return df.select(F.explode(pieces).alias("word")).where(F.col("word") != "")


def explode_phrases(df: DataFrame, skills: str = "Skills", *keep: str) -> DataFrame:
    """One row per comma-separated phrase occurrence: ``skill``, after any
    ``keep`` columns."""
    return df.select(*keep, F.explode(skill_phrases(skills)).alias("skill"))


def skill_word_counts(df: DataFrame, skills: str = "Skills") -> DataFrame:
    """Occurrences per lower-cased word: ``word``, ``n``."""
    return value_counts(lowercase_tokens(df, skills), "word")


def skill_vocabulary_size(df: DataFrame, skills: str = "Skills") -> DataFrame:
    """One row: ``n``, the number of distinct lower-cased words."""
    return lowercase_tokens(df, skills).agg(F.count_distinct("word").alias("n"))


def skill_phrase_counts(df: DataFrame, skills: str = "Skills", *by: str) -> DataFrame:
    """Occurrences per phrase (``skill``, ``n``), per value of ``by`` if given;
    repeats within one posting all count."""
    return value_counts(explode_phrases(df, skills, *by), [*by, "skill"])


def distinct_skills(df: DataFrame, skills: str = "Skills") -> DataFrame:
    """The set of phrases: one row per distinct ``skill``."""
    return explode_phrases(df, skills).distinct()


def skill_occurrences(df: DataFrame, value: str, skills: str = "Skills") -> DataFrame:
    """One row: ``n``, occurrences of the phrase ``value`` (exact match).

    Counted inside each row's phrase array (its size minus its size with the
    phrase removed), so no phrase rows are generated.
    """
    phrases = skill_phrases(skills)
    hits = F.size(phrases) - F.size(F.array_remove(phrases, F.lit(value)))
    return df.agg(F.coalesce(F.sum(hits), F.lit(0)).cast("bigint").alias("n"))


def phrases_per_posting(df: DataFrame, skills: str = "Skills") -> DataFrame:
    """Postings by their number of phrase occurrences: ``phrases``, ``postings``."""
    sized = df.select(F.size(skill_phrases(skills)).cast("int").alias("phrases"))
    return value_counts(sized, "phrases", "postings")


def skills_by_min_years(
    df: DataFrame, skills: str = "Skills", years: str = "YearsExp"
) -> DataFrame:
    """Phrase occurrences per (``min_years``, ``skill``); null years is a value."""
    tagged = df.select(min_years(years).alias("min_years"), F.col(skills))
    return skill_phrase_counts(tagged, skills, "min_years")


def skill_pair_counts(df: DataFrame, skills: str = "Skills", block: int = 256) -> DataFrame:
    """Postings naming both phrases of each co-occurring pair.

    Each posting contributes its set of distinct phrases, sorted, so every
    pair comes out once as (skill_a < skill_b).  Every list is cut into
    blocks of ``block`` phrases, and every two blocks of a list meet.  Equal
    meetings are counted before their pairs are emitted: lists that many
    postings repeat are expanded once, and the quadratic work of one huge
    posting is spread over tasks.  Blocks are shuffled as text, which is
    smaller than an array; no phrase holds a comma.
    """
    # Only a cell with a comma can name two phrases.  This test is cheap enough to run before the rows are de-duplicated.
    listed = df.where(F.contains(F.col(skills), F.lit(",")))
    sets = listed.select(F.array_sort(F.array_distinct(skill_phrases(skills))).alias("ps"))
    sets = sets.withColumn("last", F.floor(F.greatest(F.size("ps") - 1, F.lit(0)) / block).cast("int"))
    each = sets.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("bi"))
    both = each.select("ps", "bi", F.explode(F.sequence("bi", "last")).alias("bj"))

    def cut(number: str) -> Column:
        return F.array_join(F.slice("ps", F.col(number) * block + 1, F.lit(block)), ",")

    # A block that meets itself is sent once.
    other = F.when(F.col("bi") != F.col("bj"), cut("bj"))
    met = both.select(cut("bi").alias("a"), other.alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("times"))
    # Two generators keep the expansion in generated code.  Blocks of one list are in order.
    firsts = met.select("times", F.coalesce("b", "a").alias("b"), F.explode(F.split("a", ",")).alias("skill_a"))
    pairs = firsts.select("skill_a", "times", F.explode(F.split("b", ",")).alias("skill_b"))
    return pairs.where("skill_a < skill_b").groupBy("skill_a", "skill_b").agg(F.sum("times").alias("n"))
