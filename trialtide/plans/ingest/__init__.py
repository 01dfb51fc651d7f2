"""Ingest the CSV files produced by the search teams and their search form."""
