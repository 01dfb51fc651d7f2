SELECT
    origin, row_no, r.id, pub_type, date_publication, date_completion,
    c.id IS NOT NULL AS is_trial_included,
    date_publication <= DATE '2020-08-15' AS is_pub_date_cutoff_1,
    NOT regexp_matches(pub_type, 'other|interim') AS is_pub_main,
    coalesce(is_trial_included AND is_pub_date_cutoff_1 AND is_pub_main, false) AS is_included
FROM deduplicate_results r
LEFT JOIN analysis_cohort c ON c.id = r.id
