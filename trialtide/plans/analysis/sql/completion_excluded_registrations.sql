SELECT r.*, n_trn > 1 AS is_secondary, rcd_auto
FROM deduplicate_registrations r
JOIN deduplicate_trials t ON t.id = r.id
WHERE is_eligible_study AND NOT is_rcd_cutoff_1
