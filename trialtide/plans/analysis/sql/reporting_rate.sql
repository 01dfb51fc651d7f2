SELECT
    *,
    n_trials_with_results / nullif(n_trials, 0) AS rate,
    CASE
        WHEN rate >= 0.1
            THEN printf('%.0f%%', round_even(100 * n_trials_with_results / n_trials, 0))
        WHEN rate < 0.1
            THEN printf('%.1f%%', round_even(1000 * n_trials_with_results / n_trials, 0) / 10)
    END AS rate_label
FROM (
    SELECT
        (SELECT count(*) FROM analysis_cohort) AS n_trials,
        count(*) AS n_results,
        count(DISTINCT id) AS n_trials_with_results
    FROM included_results
)
