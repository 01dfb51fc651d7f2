SELECT DISTINCT ON (trialid)
    trialid, row_no,
    CASE
        WHEN date_registration IS NULL OR date_registration < DATE '2020-01-01' THEN 'not_2020'
        WHEN coalesce(study_type, '') NOT IN ('Interventional', 'Prevention')
            THEN 'not_intervention'
        WHEN recruitment_status = 'Withdrawn'
            OR regexp_matches(public_title, 'Cancelled|Retracted due to') THEN 'withdrawn'
        WHEN public_title IS NULL THEN 'no_title'
        WHEN trialid IN (SELECT trialid FROM trial_reviews) THEN 'reviewed'
        ELSE 'queued'
    END AS decision,
    count(*) OVER (PARTITION BY trialid) AS n_records
FROM ictrp_trials
WHERE trialid IS NOT NULL
ORDER BY row_no
