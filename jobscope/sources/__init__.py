"""Readers for postings tables, exported CSV files and the scraper feed."""

from jobscope.sources.tables import read_postings, read_postings_csv, read_table

__all__ = ["read_postings", "read_postings_csv", "read_table"]
