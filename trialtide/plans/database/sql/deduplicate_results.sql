SELECT r.* REPLACE (coalesce(dupe_primary, r.id) AS id)
FROM clean_results r
LEFT JOIN deduplicate_trials t ON t.id = r.id
