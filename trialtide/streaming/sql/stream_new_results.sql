SELECT DISTINCT ON (trialid, doi, pmid, url)
    row_no AS first_row_no, trialid, doi, pmid, url, pub_type, date_publication,
    snapshot_date AS first_snapshot,
    max(snapshot_date) OVER (PARTITION BY trialid, doi, pmid, url) AS last_snapshot,
    snapshot_date - date_publication AS days_to_find
FROM manual_results
ORDER BY snapshot_date, row_no
