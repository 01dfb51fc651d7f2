SELECT 1 AS stage_no, 'clean_trials' AS stage, count(*) AS n_rows, count(DISTINCT id) AS n_trials
FROM clean_trials
UNION ALL SELECT 2, 'clean_registrations', count(*), count(DISTINCT id) FROM clean_registrations
UNION ALL SELECT 3, 'clean_results', count(*), count(DISTINCT id) FROM clean_results
UNION ALL SELECT 4, 'duplicate_trial_audit', count(*), count(DISTINCT id) FROM duplicate_trial_audit
UNION ALL SELECT 5, 'deduplicate_trials', count(*), count(DISTINCT id) FROM deduplicate_trials
UNION ALL
SELECT 6, 'deduplicate_registrations', count(*), count(DISTINCT id) FROM deduplicate_registrations
UNION ALL SELECT 7, 'deduplicate_results', count(*), count(DISTINCT id) FROM deduplicate_results
UNION ALL
SELECT 8, 'trials_with_results_wide', count(*), count(DISTINCT id) FROM trials_with_results_wide
