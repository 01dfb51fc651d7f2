SELECT
    (SELECT n_included FROM screen_trials WHERE step = 0) AS n_ictrp,
    n_trials, n_results, n_trials_with_results, rate,
    (SELECT first_day FROM search_period) AS first_day,
    (SELECT last_day FROM search_period) AS last_day,
    (SELECT count(DISTINCT id) FROM included_results WHERE date_completion IS NOT NULL)
        AS n_trials_pub_cd,
    (SELECT n_negative FROM early_publication_counts WHERE route = 'any') AS n_any_pre,
    (SELECT median FROM route_lag_summary WHERE measure = 'preprint_to_article')
        AS median_preprint_article,
    (SELECT rate FROM sensitivity_latest_completion WHERE variant = 'as_reported')
        AS rate_latest_completion,
    (SELECT rate FROM sensitivity_reporting_rates WHERE scenario = 'study_completion')
        AS rate_study_completion,
    (SELECT rate FROM sensitivity_reporting_rates WHERE scenario = 'interim') AS rate_interim,
    (SELECT rate FROM sensitivity_reporting_rates WHERE scenario = 'follow_up') AS rate_follow_up,
    (SELECT n_passed FROM screen_excluded_results WHERE step = 7) AS n_unexplained_results,
    (SELECT count(*) FROM completion_excluded_registrations WHERE is_secondary)
        AS n_excluded_cross_registrations,
    (SELECT count(DISTINCT id) FROM completion_excluded_registrations WHERE is_secondary)
        AS n_excluded_cross_trials
FROM reporting_rate
