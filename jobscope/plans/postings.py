"""Named jobs over the postings table, each a function of (spark, folder).

``folder`` holds ``job_postings.parquet``.  Next to each job that has one is
a DuckDB statement over a view ``job_postings`` stating the same result; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import cleaning, experience, frequency, profiling, skill_rules, skills, spelling
from jobscope.plans import pages
from jobscope.plans.report import BatchReport, report_rows
from jobscope.plans.publish import publish
from jobscope.session import fresh_job_folder, job_folder
from jobscope.sources.tables import read_postings

# --- shared pieces of the DuckDB statements ------------------------------------

CLEAN_POSTINGS_SQL = """
SELECT DISTINCT * FROM job_postings
WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL
  AND Type IS NOT NULL AND Level IS NOT NULL AND YearsExp IS NOT NULL
  AND Country IS NOT NULL AND Skills IS NOT NULL
"""

# Phrases of a Skills cell: trailing separators stripped, split at commas with
# their white space.
PHRASES_SQL = r"""regexp_split_to_array(
  nullif(regexp_replace(Skills, '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r,]*$', ''), ''),
  '[ \t\n\x0B\f\r]*,[ \t\n\x0B\f\r]*')"""

# Integer minimum years of a YearsExp cell.
MIN_YEARS_SQL = r"""(CASE
  WHEN regexp_extract(YearsExp, '^[^-+ ]*') = 'null' THEN 0
  WHEN regexp_extract(YearsExp, '^[^-+ ]*') <> ''
   AND regexp_full_match(regexp_extract(YearsExp, '^[^-+ ]*'), '[0-9]*(\.[0-9]*)?')
  THEN TRY_CAST('0' || split_part(regexp_extract(YearsExp, '^[^-+ ]*'), '.', 1) AS INTEGER)
END)"""

WITH_CLEAN = f"WITH clean AS ({CLEAN_POSTINGS_SQL})"
WITH_PHRASES = f"{WITH_CLEAN}, phrases AS (SELECT unnest({PHRASES_SQL}) AS skill FROM clean)"
WITH_WORDS = (
    f"{WITH_CLEAN}, words AS (SELECT word FROM "
    "(SELECT unnest(string_split(lower(Skills), ' ')) AS word FROM clean) WHERE word <> '')"
)


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    """Postings without nulls, repeated ones included: enough where only
    distinct values matter, and no whole row is shuffled."""
    return cleaning.drop_null_rows(read_postings(spark, folder))


def _clean(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return cleaning.clean_rows(read_postings(spark, folder), *keep)


# --- profiling of the raw table ---------------------------------------------


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First ten raw postings in ascending order of all columns, cells longer
    than ten characters shortened to seven and ``...``."""
    return profiling.preview_rows(read_postings(spark, folder))


PREVIEW_ROWS_SQL = """
SELECT CASE WHEN length(COLUMNS(*)) > 10 THEN left(COLUMNS(*), 7) || '...' ELSE COLUMNS(*) END
FROM (SELECT * FROM job_postings ORDER BY ALL NULLS FIRST LIMIT 10)
"""


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column's position, name, type and nullability."""
    return profiling.schema_report(read_postings(spark, folder))


SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS ordinal, column_name,
       replace(column_type, 'VARCHAR', 'string') AS data_type, "null" = 'YES' AS is_nullable
FROM (DESCRIBE SELECT * FROM job_postings)
"""


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw rows, repeats and incomplete rows included."""
    return profiling.row_count(read_postings(spark, folder))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM job_postings"

_STATS_BASE = r"""
WITH u AS (
  SELECT column_name, v FROM job_postings
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), t AS (
  SELECT column_name, v,
    CASE WHEN regexp_full_match(v,
      '[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*')
    THEN TRY_CAST(regexp_replace(v, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS DOUBLE)
    END AS x
  FROM u
)
"""


def describe_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: count, mean, stddev, min and max (typed)."""
    return profiling.describe_stats(read_postings(spark, folder))


DESCRIBE_STATS_SQL = _STATS_BASE + """
SELECT column_name, count(v) AS n, round(avg(x), 4) AS mean, round(stddev_samp(x), 4) AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM t GROUP BY column_name
"""


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: the describe statistics plus exact quartiles."""
    return profiling.summary_stats(read_postings(spark, folder), exact=True)


SUMMARY_STATS_SQL = _STATS_BASE + """
SELECT column_name, count(v) AS n, round(avg(x), 4) AS mean, round(stddev_samp(x), 4) AS stddev,
       min(v) AS min_value, max(v) AS max_value,
       quantile_disc(x, 0.25) AS p25, quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75
FROM t GROUP BY column_name
"""


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: nulls, distinct values and value lengths."""
    return profiling.column_profile(read_postings(spark, folder))


COLUMN_PROFILE_SQL = """
WITH u AS (
  SELECT column_name, v FROM job_postings
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values,
       CAST(min(length(v)) AS INTEGER) AS min_length, CAST(max(length(v)) AS INTEGER) AS max_length
FROM u GROUP BY column_name
"""


def duplicate_row_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    return cleaning.duplicate_row_groups(read_postings(spark, folder))


DUPLICATE_ROW_GROUPS_SQL = """
SELECT *, count(*) AS copies FROM job_postings GROUP BY ALL HAVING count(*) > 1
"""

# --- cleaning -----------------------------------------------------------------


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One of each set of raw rows equal in all columns."""
    return cleaning.drop_duplicate_rows(read_postings(spark, folder))


DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM job_postings"


def drop_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with no null in any column, repeats kept."""
    return cleaning.drop_null_rows(read_postings(spark, folder))


DROP_NULL_ROWS_SQL = """
SELECT * FROM job_postings
WHERE Title IS NOT NULL AND Company IS NOT NULL AND Location IS NOT NULL
  AND Type IS NOT NULL AND Level IS NOT NULL AND YearsExp IS NOT NULL
  AND Country IS NOT NULL AND Skills IS NOT NULL
"""


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings: complete rows, each distinct row once."""
    return _clean(spark, folder)


CLEAN_ROWS_SQL = CLEAN_POSTINGS_SQL


def clean_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean row counts."""
    return cleaning.clean_counts(read_postings(spark, folder))


CLEAN_COUNTS_SQL = f"""{WITH_CLEAN}
SELECT (SELECT count(*) FROM job_postings) AS rows_before, (SELECT count(*) FROM clean) AS rows_after
"""


def clean_data_page(spark: SparkSession, folder: str) -> DataFrame:
    """Number of clean postings."""
    return pages.clean_data_page(read_postings(spark, folder)).rows


CLEAN_DATA_PAGE_SQL = f"{WITH_CLEAN} SELECT count(*) AS n FROM clean"


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The Skills column of clean postings, renamed ``skill_text``."""
    return _clean(spark, folder).select(F.col("Skills").alias("skill_text"))


PROJECT_RENAME_SQL = f"{WITH_CLEAN} SELECT Skills AS skill_text FROM clean"

# --- rankings -------------------------------------------------------------------


def _ranking(spark: SparkSession, folder: str, key: str) -> DataFrame:
    return frequency.ranked(frequency.value_counts(_clean(spark, folder), key), key)


def _ranking_sql(key: str) -> str:
    return f"{WITH_CLEAN} SELECT {key}, count(*) AS n FROM clean GROUP BY {key} ORDER BY n DESC, {key}"


def jobs_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Companies by number of clean postings, most first."""
    return _ranking(spark, folder, "Company")


def jobs_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Titles by number of clean postings, most first."""
    return _ranking(spark, folder, "Title")


def jobs_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Locations by number of clean postings, most first."""
    return _ranking(spark, folder, "Location")


def jobs_per_level(spark: SparkSession, folder: str) -> DataFrame:
    """Career levels by number of clean postings, most first."""
    return _ranking(spark, folder, "Level")


def jobs_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Employment types by number of clean postings, most first."""
    return _ranking(spark, folder, "Type")


def jobs_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Countries by number of clean postings, most first."""
    return _ranking(spark, folder, "Country")


JOBS_PER_COMPANY_SQL = _ranking_sql("Company")
JOBS_PER_TITLE_SQL = _ranking_sql("Title")
JOBS_PER_LOCATION_SQL = _ranking_sql("Location")
JOBS_PER_LEVEL_SQL = _ranking_sql("Level")
JOBS_PER_TYPE_SQL = _ranking_sql("Type")
JOBS_PER_COUNTRY_SQL = _ranking_sql("Country")


def _published(page: pages.Page, spark: SparkSession, name: str) -> DataFrame:
    """The page's rows, written with its figures to a new job folder."""
    return page.publish(fresh_job_folder(spark, name))


def _top_sql(key: str, k: int) -> str:
    return _ranking_sql(key) + f" LIMIT {k}"


def count_jobs_page(spark: SparkSession, folder: str) -> DataFrame:
    """The five companies with most clean postings; their number is written beside them."""
    return _published(pages.count_jobs_page(read_postings(spark, folder)), spark, "count_jobs_page")


def job_title_page(spark: SparkSession, folder: str) -> DataFrame:
    """The five titles with most clean postings; their number is written beside them."""
    return _published(pages.job_title_page(read_postings(spark, folder)), spark, "job_title_page")


def areas_page(spark: SparkSession, folder: str) -> DataFrame:
    """The five locations with most clean postings; their number is written beside them."""
    return _published(pages.areas_page(read_postings(spark, folder)), spark, "areas_page")


def title_bar_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Bar data: the ten titles with most clean postings."""
    return pages.bar_chart(read_postings(spark, folder), "Title").rows


def areas_bar_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Bar data: the ten locations with most clean postings."""
    return pages.bar_chart(read_postings(spark, folder), "Location").rows


def company_pie_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Pie data: the ten companies with most clean postings and their shares
    of those ten."""
    return pages.company_pie_chart(read_postings(spark, folder)).rows


COUNT_JOBS_PAGE_SQL = _top_sql("Company", 5)
JOB_TITLE_PAGE_SQL = _top_sql("Title", 5)
AREAS_PAGE_SQL = _top_sql("Location", 5)
TITLE_BAR_CHART_SQL = _top_sql("Title", 10)
AREAS_BAR_CHART_SQL = _top_sql("Location", 10)
COMPANY_PIE_CHART_SQL = f"""
SELECT Company, n, n / CAST(sum(n) OVER () AS DOUBLE) AS share
FROM ({_top_sql("Company", 10)}) ORDER BY n DESC, Company
"""


def company_share_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every company's share of all clean postings, most first."""
    counts = frequency.value_counts(_clean(spark, folder), "Company")
    return frequency.ranked(frequency.with_share_of_total(counts), "Company")


COMPANY_SHARE_ALL_SQL = f"""
SELECT Company, n, n / CAST(sum(n) OVER () AS DOUBLE) AS share
FROM ({_ranking_sql("Company")}) ORDER BY n DESC, Company
"""


def group_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numbers of distinct companies, titles and locations."""
    return frequency.distinct_counts(
        _complete(spark, folder), {"companies": "Company", "titles": "Title", "locations": "Location"}
    )


GROUP_CARDINALITY_SQL = f"""{WITH_CLEAN}
SELECT count(DISTINCT Company) AS companies, count(DISTINCT Title) AS titles,
       count(DISTINCT Location) AS locations FROM clean
"""


def approx_group_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated numbers of distinct companies, titles and locations (about
    0.8% relative standard error)."""
    return frequency.approx_distinct_counts(
        _complete(spark, folder), {"companies": "Company", "titles": "Title", "locations": "Location"}
    )


def company_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings per (Company, Title), most first."""
    counts = frequency.value_counts(_clean(spark, folder), ["Company", "Title"])
    return frequency.ranked(counts, ["Company", "Title"])


COMPANY_TITLE_COUNTS_SQL = f"""{WITH_CLEAN}
SELECT Company, Title, count(*) AS n FROM clean GROUP BY Company, Title ORDER BY n DESC, Company, Title
"""


def top_titles_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, its three titles with most clean postings."""
    counts = frequency.value_counts(_clean(spark, folder), ["Location", "Title"])
    return frequency.top_k_per_group(counts, "Location", "Title", 3)


TOP_TITLES_PER_LOCATION_SQL = f"""{WITH_CLEAN}
SELECT * FROM (
  SELECT Location, Title, n,
         CAST(row_number() OVER (PARTITION BY Location ORDER BY n DESC, Title) AS INTEGER) AS rank
  FROM (SELECT Location, Title, count(*) AS n FROM clean GROUP BY Location, Title)
) WHERE rank <= 3
"""


def company_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Employers written in several spellings differing only in case or white
    space, with the number of spellings and their clean postings."""
    counts = frequency.value_counts(_clean(spark, folder), "Company")
    return (
        counts.groupBy(spelling.normal_form("Company").alias("company_key"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("n"))
        .where(F.col("spellings") >= 2)
    )


COMPANY_SPELLING_VARIANTS_SQL = rf"""{WITH_CLEAN}
SELECT lower(regexp_replace(regexp_replace(Company, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                            '[ \t\n\x0B\f\r]+', ' ', 'g')) AS company_key,
       count(DISTINCT Company) AS spellings, count(*) AS n
FROM clean GROUP BY company_key HAVING count(DISTINCT Company) >= 2
"""


def standardise_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings with one spelling for each employer, title and location,
    duplicates that this reveals dropped; published under the shared
    checkpoint folder as ``jobscope/standardised_postings``."""
    return publish(spelling.standardise(_clean(spark, folder)), job_folder(spark, "standardised_postings"))


def _common_spelling_sql(column: str) -> str:
    form = (
        rf"lower(regexp_replace(regexp_replace({column}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), "
        r"'[ \t\n\x0B\f\r]+', ' ', 'g'))"
    )
    return f"""(
  SELECT {column} AS spelling, first_value({column}) OVER (PARTITION BY {form} ORDER BY count(*) DESC, {column}) AS common
  FROM clean GROUP BY {column})"""


STANDARDISE_POSTINGS_SQL = f"""{WITH_CLEAN}
SELECT DISTINCT t.common AS Title, c.common AS Company, l.common AS Location, Type, Level, YearsExp, Country, Skills
FROM clean JOIN {_common_spelling_sql("Title")} t ON Title = t.spelling
JOIN {_common_spelling_sql("Company")} c ON Company = c.spelling
JOIN {_common_spelling_sql("Location")} l ON Location = l.spelling
"""

# --- skills -----------------------------------------------------------------------


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated piece of clean Skills cells, empty pieces included."""
    return skills.explode_words(_clean(spark, folder))


EXPLODE_WORDS_SQL = f"{WITH_CLEAN} SELECT unnest(string_split(Skills, ' ')) AS word FROM clean"


def drop_empty_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The space-separated pieces without the empty ones, case kept."""
    return explode_words(spark, folder).where(F.col("word") != "")


DROP_EMPTY_TOKENS_SQL = f"SELECT word FROM ({EXPLODE_WORDS_SQL}) WHERE word <> ''"


def lowercase_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every lower-cased skill word of clean postings, one row per occurrence."""
    return skills.lowercase_tokens(_clean(spark, folder))


LOWERCASE_TOKENS_SQL = f"{WITH_WORDS} SELECT word FROM words"


def skill_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per lower-cased skill word, most first."""
    return frequency.ranked(skills.skill_word_counts(_clean(spark, folder)), "word")


SKILL_WORD_COUNTS_SQL = f"{WITH_WORDS} SELECT word, count(*) AS n FROM words GROUP BY word ORDER BY n DESC, word"


def skills_page(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent lower-cased skill words."""
    return _published(pages.skills_page(read_postings(spark, folder)), spark, "skills_page")


SKILLS_PAGE_SQL = SKILL_WORD_COUNTS_SQL + " LIMIT 10"


def skill_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct lower-cased skill words."""
    return skills.skill_vocabulary_size(_complete(spark, folder))


SKILL_VOCABULARY_SIZE_SQL = f"{WITH_WORDS} SELECT count(DISTINCT word) AS n FROM words"


def explode_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Every comma-separated skill phrase of clean postings, one row each."""
    return skills.explode_phrases(_clean(spark, folder))


EXPLODE_PHRASES_SQL = f"{WITH_PHRASES} SELECT skill FROM phrases"


def distinct_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The set of skill phrases."""
    return skills.distinct_skills(_complete(spark, folder))


DISTINCT_SKILLS_SQL = f"{WITH_PHRASES} SELECT DISTINCT skill FROM phrases"


def skill_occurrences(spark: SparkSession, folder: str, value: str = "SQL") -> DataFrame:
    """Occurrences of the phrase ``value`` (default ``SQL``), 0 if none."""
    return skills.skill_occurrences(_clean(spark, folder), value)


SKILL_OCCURRENCES_SQL = f"{WITH_PHRASES} SELECT count(*) AS n FROM phrases WHERE skill = 'SQL'"


def skill_phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per skill phrase."""
    return skills.skill_phrase_counts(_clean(spark, folder))


SKILL_PHRASE_COUNTS_SQL = f"{WITH_PHRASES} SELECT skill, count(*) AS n FROM phrases GROUP BY skill"


def ranked_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Skill phrases by occurrences, most first, ties by phrase."""
    return frequency.ranked(skills.skill_phrase_counts(_clean(spark, folder)), "skill")


RANKED_SKILLS_SQL = SKILL_PHRASE_COUNTS_SQL + " ORDER BY n DESC, skill"


def skills_per_company(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase occurrences per (Company, skill)."""
    return skills.skill_phrase_counts(_clean(spark, folder, "Company", "Skills"), "Skills", "Company")


def skills_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase occurrences per (Location, skill)."""
    return skills.skill_phrase_counts(_clean(spark, folder), "Skills", "Location")


def _skills_per_sql(key: str) -> str:
    return (
        f"{WITH_CLEAN} SELECT {key}, skill, count(*) AS n FROM "
        f"(SELECT {key}, unnest({PHRASES_SQL}) AS skill FROM clean) GROUP BY {key}, skill"
    )


SKILLS_PER_COMPANY_SQL = _skills_per_sql("Company")
SKILLS_PER_LOCATION_SQL = _skills_per_sql("Location")


def top_skills_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, its five most named skill phrases."""
    counts = skills.skill_phrase_counts(_clean(spark, folder), "Skills", "Title")
    return frequency.top_k_per_group(counts, "Title", "skill", 5)


TOP_SKILLS_PER_TITLE_SQL = f"""
SELECT * FROM (
  SELECT Title, skill, n,
         CAST(row_number() OVER (PARTITION BY Title ORDER BY n DESC, skill) AS INTEGER) AS rank
  FROM ({_skills_per_sql("Title")})
) WHERE rank <= 5
"""


def skill_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per unordered pair of distinct phrases, the clean postings naming both."""
    return skills.skill_pair_counts(_clean(spark, folder, "Skills"))


SKILL_PAIR_COUNTS_SQL = f"""{WITH_CLEAN}, sets AS (
  SELECT row_number() OVER () AS pid, list_distinct({PHRASES_SQL}) AS ps FROM clean
), items AS (SELECT pid, unnest(ps) AS skill FROM sets)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n
FROM items a JOIN items b ON a.pid = b.pid AND a.skill < b.skill
GROUP BY a.skill, b.skill
"""


def phrases_per_posting_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings by their number of skill phrases."""
    return skills.phrases_per_posting(_clean(spark, folder)).orderBy("phrases")


PHRASES_PER_POSTING_HISTOGRAM_SQL = f"""{WITH_CLEAN}
SELECT CAST(coalesce(len({PHRASES_SQL}), 0) AS INTEGER) AS phrases, count(*) AS postings
FROM clean GROUP BY phrases ORDER BY phrases
"""

# --- experience ------------------------------------------------------------------


def leading_token(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings with YearsExp cut before its first '-', '+' or space."""
    return experience.leading_token(_clean(spark, folder))


LEADING_TOKEN_SQL = f"{WITH_CLEAN} SELECT * REPLACE (regexp_extract(YearsExp, '^[^-+ ]*') AS YearsExp) FROM clean"


def replace_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """The leading token with the word ``null`` replaced by ``0``."""
    df = leading_token(spark, folder)
    return df.withColumn(
        "YearsExp", F.when(F.col("YearsExp") == "null", "0").otherwise(F.col("YearsExp"))
    )


REPLACE_SENTINEL_SQL = (
    "SELECT * REPLACE (CASE WHEN YearsExp = 'null' THEN '0' ELSE YearsExp END AS YearsExp) "
    f"FROM ({LEADING_TOKEN_SQL})"
)


def years_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings with YearsExp as integer minimum years."""
    return experience.years_experience(_clean(spark, folder))


def experience_page(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings with YearsExp as integer minimum years (page rows)."""
    return _published(pages.experience_page(read_postings(spark, folder)), spark, "experience_page")


YEARS_EXPERIENCE_SQL = f"{WITH_CLEAN} SELECT * REPLACE ({MIN_YEARS_SQL} AS YearsExp) FROM clean"
EXPERIENCE_PAGE_SQL = YEARS_EXPERIENCE_SQL


def experience_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings per integer minimum years, null first."""
    return experience.experience_histogram(_clean(spark, folder))


EXPERIENCE_HISTOGRAM_SQL = f"""{WITH_CLEAN}
SELECT {MIN_YEARS_SQL} AS min_years, count(*) AS postings FROM clean
GROUP BY min_years ORDER BY min_years NULLS FIRST
"""


def experience_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: postings, postings with known years, least, greatest and mean."""
    return experience.experience_by(_clean(spark, folder), "Title")


def experience_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per level: postings, postings with known years, least, greatest and mean."""
    return experience.experience_by(_clean(spark, folder), "Level")


def _experience_by_sql(key: str) -> str:
    return f"""{WITH_CLEAN}
SELECT {key}, count(*) AS n, count(y) AS known, min(y) AS min_years, max(y) AS max_years,
       avg(y) AS avg_years
FROM (SELECT {key}, {MIN_YEARS_SQL} AS y FROM clean) GROUP BY {key}
"""


EXPERIENCE_BY_TITLE_SQL = _experience_by_sql("Title")
EXPERIENCE_BY_LEVEL_SQL = _experience_by_sql("Level")


def skills_by_min_years(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase occurrences per (minimum years, skill)."""
    return skills.skills_by_min_years(_clean(spark, folder))


SKILLS_BY_MIN_YEARS_SQL = f"""{WITH_CLEAN}
SELECT min_years, skill, count(*) AS n FROM (
  SELECT {MIN_YEARS_SQL} AS min_years, unnest({PHRASES_SQL}) AS skill FROM clean
) GROUP BY min_years, skill
"""

# --- pages over the raw table -----------------------------------------------------


def show_data_page(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten raw rows with cells cut to ten characters."""
    return _published(pages.show_data_page(read_postings(spark, folder)), spark, "show_data_page")


def show_structure_page(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: count, mean, stddev, min and max."""
    return _published(pages.show_structure_page(read_postings(spark, folder)), spark, "show_structure_page")


SHOW_STRUCTURE_PAGE_SQL = DESCRIBE_STATS_SQL


def show_summary_page(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: statistics with approximate quartiles."""
    return pages.show_summary_page(read_postings(spark, folder)).rows


def next_skill_rules(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Which further skill postings ask for along with others: one row per
    frequent set of phrases and phrase in it, over clean postings."""
    return skill_rules.next_skill_rules(_clean(spark, folder), min_share)


# --- the batch report and the published table --------------------------------------


def batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every section of the report to a new job folder, from one cleaned
    table, and returns the final one: every skill phrase by occurrences."""
    path = fresh_job_folder(spark, "batch_report")
    BatchReport(read_postings(spark, folder)).write(path)
    return frequency.ranked(spark.read.parquet(f"{path}/skills"), "skill")


BATCH_REPORT_SQL = RANKED_SKILLS_SQL


def report_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the whole report to a new folder of tables, and returns its
    counts and full rankings as one list of section, item and n."""
    path = fresh_job_folder(spark, "report_snapshot")
    report = BatchReport(read_postings(spark, folder))
    report.write(path)
    return report_rows(spark, path)


REPORT_SNAPSHOT_SQL = f"""{WITH_PHRASES}
SELECT 'counts' AS section, 'rows_before' AS item, count(*) AS n FROM job_postings
UNION ALL SELECT 'counts', 'rows_after', count(*) FROM clean
UNION ALL SELECT 'companies', Company, count(*) FROM clean GROUP BY Company
UNION ALL SELECT 'titles', Title, count(*) FROM clean GROUP BY Title
UNION ALL SELECT 'locations', Location, count(*) FROM clean GROUP BY Location
UNION ALL SELECT 'skills', skill, count(*) FROM phrases GROUP BY skill
"""


# --- the advertised model -------------------------------------------------------


def posting_model(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings with their k-means cluster over title and company, from
    a model trained on all clean postings."""
    from jobscope.operators.model import fit_posting_model

    clean = _clean(spark, folder)
    if clean.isEmpty():  # nothing to train on
        return clean.withColumns({"min_years": F.lit(0.0), "cluster": F.lit(0)})
    return fit_posting_model(clean).assign(clean)


def company_clusters_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and most common titles, companies and levels of each cluster of
    the posting model."""
    from jobscope.operators.model import profile_clusters

    return profile_clusters(posting_model(spark, folder))
