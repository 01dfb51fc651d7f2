-- The cohort, and whether each trial has an included result.
SELECT *, id IN (SELECT id FROM included_results) AS has_results FROM analysis_cohort
