"""Operators that turn crawled text into training data for language models.

Nothing else in the library depends on this package. `jobs` applies each operator to a directory of
Parquet tables, and `corpus_pipeline.py` in the repository root chains five of them.
"""
