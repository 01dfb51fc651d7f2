WITH cutoffs AS (
    SELECT last_day(c.month) AS completion_cutoff, p.day::DATE AS publication_cutoff
    FROM generate_series(DATE '2020-03-01', DATE '2020-12-01', INTERVAL 1 MONTH) c (month),
        generate_series(DATE '2020-04-15', DATE '2021-02-15', INTERVAL 1 MONTH) p (day)
    WHERE publication_cutoff > completion_cutoff
),
eligible AS (
    FROM deduplicate_trials
    WHERE is_eligible_study AND is_clinical_trial_manual AND is_covid_manual
        AND is_not_withdrawn_manual AND NOT is_dupe
)
SELECT
    completion_cutoff, publication_cutoff,
    count(DISTINCT id) AS n_trials,
    count(DISTINCT id) FILTER (is_pub_main AND date_publication <= publication_cutoff)
        AS n_trials_with_results,
    n_trials_with_results / nullif(n_trials, 0) AS rate
FROM cutoffs
LEFT JOIN eligible ON rcd_auto <= completion_cutoff
LEFT JOIN result_inclusion_flags USING (id)
GROUP BY completion_cutoff, publication_cutoff
