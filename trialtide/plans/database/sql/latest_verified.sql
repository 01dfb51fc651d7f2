-- The newest snapshot of the verified results.
SELECT *
FROM verified_results
WHERE snapshot_date = (SELECT max(snapshot_date) FROM verified_results)
