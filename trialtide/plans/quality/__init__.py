"""Data quality checks and profiles that flag records for manual review."""
