SELECT
    snapshot_date,
    count(*) AS n_rows,
    count(included_id) AS n_results,
    count(DISTINCT included_id) AS n_trials_with_results,
    n_trials_with_results / nullif((SELECT count(*) FROM analysis_cohort), 0) AS rate
FROM (
    SELECT
        snapshot_date,
        CASE
            WHEN date_publication <= DATE '2020-08-15'
                AND NOT regexp_matches(pub_type, 'other|interim')
                AND (date_completion IS NULL OR doi <> '10.5555/void.0001') THEN c.id
        END AS included_id
    FROM manual_results
    LEFT JOIN deduplicate_trials t USING (trialid)
    LEFT JOIN analysis_cohort c ON c.id = coalesce(t.dupe_primary, t.id)
)
GROUP BY snapshot_date
