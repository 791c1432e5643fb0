"""jobscope: job-postings analytics as lazy Spark DataFrame operations.

The library loads postings (Parquet tables, exported CSV files or a scraper
feed), profiles them, removes incomplete and duplicate rows, ranks companies,
titles and locations, counts skills by word and by phrase, turns free-text
experience into integer years and keeps running aggregates over a stream of
delivered batches.  Every operator takes and returns DataFrames; nothing is
collected to the driver unless a caller asks for it.

Named jobs of the form ``f(spark, folder)`` live in :mod:`jobscope.plans`
and :mod:`jobscope.streaming.feed_streams`; ``python -m jobscope list``
prints them.
"""

from jobscope.operators.cleaning import clean_counts, clean_rows, drop_duplicate_rows, drop_null_rows
from jobscope.operators.frequency import ranked, top_k, top_k_per_group, value_counts
from jobscope.operators.skills import explode_phrases, lowercase_tokens, skill_phrase_counts, skill_word_counts
from jobscope.plans.report import BatchReport
from jobscope.schema import POSTING_COLUMNS
from jobscope.sources.tables import read_postings, read_postings_csv

__all__ = [
    "POSTING_COLUMNS",
    "BatchReport",
    "clean_counts",
    "clean_rows",
    "drop_duplicate_rows",
    "drop_null_rows",
    "explode_phrases",
    "lowercase_tokens",
    "ranked",
    "read_postings",
    "read_postings_csv",
    "skill_phrase_counts",
    "skill_word_counts",
    "top_k",
    "top_k_per_group",
    "value_counts",
]
