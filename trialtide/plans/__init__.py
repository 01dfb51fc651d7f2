"""The study's batch jobs.

A job is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write output
also take `out_dir`, and those that depend on the study's cutoffs take `protocol`.
"""
