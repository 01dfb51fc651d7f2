-- The newest snapshot of the hand-found results.
SELECT * FROM manual_results WHERE snapshot_date = (SELECT max(snapshot_date) FROM manual_results)
