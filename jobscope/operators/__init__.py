"""DataFrame -> DataFrame operators over postings tables."""
