-- The latest of all candidate completion dates of each id, skipping missing ones.
SELECT DISTINCT ON (id) *
FROM (
    SELECT id, rcd_auto AS latest_date_completion, 'auto' AS source FROM analysis_cohort
    UNION ALL SELECT id, rcd_manual, 'manual' FROM analysis_cohort
    UNION ALL SELECT id, date_completion, 'publication' FROM deduplicate_results
)
WHERE latest_date_completion IS NOT NULL
ORDER BY latest_date_completion DESC, source
