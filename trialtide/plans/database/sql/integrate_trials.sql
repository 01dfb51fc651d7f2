SELECT
    t.id, t.row_no, t.trialid, t.source_register,
    s.trial_status, s.pcd, s.scd AS scd_auto, s.relevant_comp_date AS rcd_auto,
    s.tabular_results, s.potential_other_results, s.registry_scraped,
    m.clinical_trial, m.covid, m.withdrawn, m.scd AS scd_manual, m.rcd AS rcd_manual
FROM trial_records t
LEFT JOIN (
    SELECT DISTINCT ON (trial_id) *, true AS registry_scraped
    FROM registry_scrapes
    ORDER BY scrape_no
) s ON s.trial_id = t.scrape_key
LEFT JOIN trial_reviews m ON m.trialid = t.trialid
