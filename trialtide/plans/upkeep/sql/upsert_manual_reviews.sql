SELECT DISTINCT ON (trialid)
    trialid, clinical_trial, covid, withdrawn, scd, rcd,
    min(snapshot_date) OVER (PARTITION BY trialid) AS first_snapshot,
    snapshot_date AS last_snapshot,
    snapshot_date = (SELECT max(snapshot_date) FROM manual_trials) AS is_current
FROM manual_trials
WHERE trialid IS NOT NULL
ORDER BY snapshot_date DESC, row_no
