WITH picked AS (
    SELECT unnest(['per_protocol', 'study_completion']) AS scenario, id, pub_type
    FROM included_results
    UNION ALL
    SELECT 'interim', id, pub_type
    FROM result_inclusion_flags
    WHERE is_pub_date_cutoff_1 AND NOT contains(pub_type, 'other')
    UNION ALL
    SELECT 'follow_up', id, pub_type
    FROM result_inclusion_flags
    WHERE is_pub_main AND date_publication <= DATE '2020-10-01'
)
SELECT
    s.scenario,
    count(DISTINCT c.id) AS n_trials,
    count(r.id) AS n_results,
    count(*) FILTER (contains(pub_type, 'interim')) AS n_interim_results,
    count(DISTINCT r.id) AS n_trials_with_results,
    n_trials_with_results / nullif(n_trials, 0) AS rate
FROM (SELECT unnest(['per_protocol', 'study_completion', 'interim', 'follow_up']) AS scenario) s
LEFT JOIN analysis_cohort c ON s.scenario <> 'study_completion' OR scd_auto < DATE '2020-07-01'
LEFT JOIN picked r ON r.scenario = s.scenario AND r.id = c.id
GROUP BY s.scenario
