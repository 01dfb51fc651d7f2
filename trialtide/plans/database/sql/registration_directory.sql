SELECT
    trn, registry, n_trn, id, t.trialid, trial_status, t.rcd_auto,
    id IN (SELECT id FROM analysis_cohort) AS in_cohort,
    count(*) OVER (PARTITION BY id) AS n_registrations,
    coalesce(n_results, 0) AS n_results,
    first_full_result
FROM deduplicate_registrations
JOIN integrate_trials t USING (id)
LEFT JOIN (
    SELECT
        id, count(*) AS n_results, min(date_publication) FILTER (is_pub_main) AS first_full_result
    FROM result_inclusion_flags
    GROUP BY id
) USING (id)
