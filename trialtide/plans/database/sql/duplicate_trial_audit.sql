SELECT
    trn, id, trialid, trialid_registry,
    row_number() OVER ranked AS rank,
    rank > 1 AS is_dupe,
    if(rank > 1, first_value(id) OVER ranked, NULL) AS dupe_primary
FROM clean_registrations
JOIN trial_precedence USING (id)
WINDOW ranked AS (PARTITION BY trn ORDER BY precedence)
QUALIFY count(*) OVER (PARTITION BY trn) > 1
