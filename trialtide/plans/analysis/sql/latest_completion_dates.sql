SELECT d.*, c.id IS NOT NULL AS in_cohort
FROM best_completion_dates d
LEFT JOIN analysis_cohort c ON c.id = d.id
WHERE c.id IS NULL OR c.rcd_manual IS NOT NULL
