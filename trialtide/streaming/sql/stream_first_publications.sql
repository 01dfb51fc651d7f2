SELECT
    trialid, snapshot_date,
    count(*) AS n_results,
    min(date_publication) FILTER (NOT regexp_matches(pub_type, 'other|interim')) AS first_any,
    min(date_publication) FILTER (pub_type = 'full_results_journal_article') AS first_article,
    min(date_publication) FILTER (pub_type = 'full_results_preprint') AS first_preprint,
    min(date_publication) FILTER (pub_type = 'summary_results') AS first_summary
FROM manual_results
WHERE trialid IS NOT NULL
GROUP BY trialid, snapshot_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY trialid)
