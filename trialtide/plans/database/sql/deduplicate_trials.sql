SELECT t.*, dupe_primary IS NOT NULL AS is_dupe, dupe_primary
FROM clean_trials t
LEFT JOIN (
    SELECT a.id, arg_min(dupe_primary, precedence) AS dupe_primary
    FROM duplicate_trial_audit a
    JOIN trial_precedence p ON p.id = a.dupe_primary
    GROUP BY a.id
) USING (id)
