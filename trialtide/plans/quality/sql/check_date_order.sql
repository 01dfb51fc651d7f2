SELECT DISTINCT
    'primary_after_study' AS rule, scrape_no AS source_row, trial_id AS trial_key,
    pcd - scd AS gap_days
FROM registry_scrapes
WHERE pcd > scd
UNION ALL
SELECT 'completed_after_published', row_no, trialid, date_completion - date_publication
FROM latest_findings
WHERE date_completion > date_publication
UNION ALL
SELECT 'registered_after_published', r.row_no, trialid, date_registration - date_publication
FROM latest_findings r
JOIN trial_records USING (trialid)
WHERE date_registration > date_publication
