"""Pipelines that build the trials, registrations and results tables from the raw sources."""
