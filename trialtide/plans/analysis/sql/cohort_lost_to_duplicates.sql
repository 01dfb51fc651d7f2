SELECT
    lost.dupe_primary,
    winner.trialid AS primary_trialid,
    failure.name AS failed_criterion,
    count(*) AS n_lost,
    arg_min(lost.id, precedence) AS proposed_id
FROM deduplicate_trials lost
JOIN trial_precedence p ON p.id = lost.id
JOIN trial_records winner ON winner.id = lost.dupe_primary
JOIN screening_steps failure ON failure.id = lost.dupe_primary AND failure.value IS NOT TRUE
WHERE lost.is_analysis_pop_cutoff_1
GROUP BY ALL
