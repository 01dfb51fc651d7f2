"""Cohort analyses.

`data_dir` can point to the raw tables or to the output of `build_study_database`. Prefer the built
database when running several analyses, so that the data is cleaned only once.
"""
