-- The review that counts for each trial.
SELECT DISTINCT ON (trialid) * FROM latest_reviews WHERE trialid IS NOT NULL ORDER BY row_no
