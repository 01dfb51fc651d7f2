-- The newest snapshot of the screening sheet.
SELECT * FROM manual_trials WHERE snapshot_date = (SELECT max(snapshot_date) FROM manual_trials)
