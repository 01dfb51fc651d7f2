SELECT
    v.row_no AS verified_row_no,
    m.row_no AS manual_row_no,
    if(v.doi = m.doi, 'doi', 'pmid') AS matched_on,
    trialid, trn_1
FROM verified_results v
JOIN manual_results m ON v.doi = m.doi OR v.pmid = m.pmid
WHERE m.snapshot_date - v.snapshot_date BETWEEN 0 AND 90
