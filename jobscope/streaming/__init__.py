"""Structured Streaming jobs over the scraper feed."""
