SELECT
    trn,
    coalesce(dupe_primary, n.id) AS id,
    row_number() OVER (
        PARTITION BY coalesce(dupe_primary, n.id)
        ORDER BY preference NULLS LAST, is_listed, n.row_no, place
    ) AS n_trn,
    source,
    if(preference IS NULL, NULL, registry) AS registry
FROM (SELECT DISTINCT ON (trn) * FROM trial_numbers ORDER BY is_listed, row_no, place) n
JOIN deduplicate_trials t ON t.id = n.id
