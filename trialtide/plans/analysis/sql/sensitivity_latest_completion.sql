WITH dates AS (
    SELECT 'as_reported' AS variant, * EXCLUDE in_cohort FROM latest_completion_dates
    UNION ALL
    SELECT 'cohort_only', * FROM best_completion_dates SEMI JOIN analysis_cohort USING (id)
)
SELECT
    variant,
    count(*) FILTER (source = 'manual') AS n_from_manual,
    count(*) FILTER (source = 'publication') AS n_from_publication,
    count(*) FILTER (latest_date_completion <= DATE '2020-06-30') AS n_trials,
    count(*) FILTER (latest_date_completion <= DATE '2020-06-30' AND has_results)
        AS n_trials_with_results,
    n_trials_with_results / nullif(n_trials, 0) AS rate
FROM (SELECT unnest(['as_reported', 'cohort_only']) AS variant)
LEFT JOIN dates USING (variant)
LEFT JOIN cohort_outcomes USING (id)
GROUP BY variant
