SELECT 'split_number' AS rule, trn AS subject, count(DISTINCT coalesce(dupe_primary, id)) AS n
FROM clean_registrations
JOIN deduplicate_trials USING (id)
GROUP BY trn
HAVING n > 1
UNION ALL
SELECT 'several_primaries', id, count(DISTINCT dupe_primary) AS n
FROM duplicate_trial_audit
GROUP BY id
HAVING n > 1
UNION ALL
SELECT 'chained_primary', dupe_primary, count(*)
FROM deduplicate_trials
WHERE dupe_primary IN (SELECT id FROM deduplicate_trials WHERE is_dupe)
GROUP BY dupe_primary
UNION ALL
SELECT 'result_on_duplicate', id, count(*)
FROM deduplicate_results
WHERE id IN (SELECT id FROM deduplicate_trials WHERE is_dupe)
GROUP BY id
