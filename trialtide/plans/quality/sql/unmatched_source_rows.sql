WITH unmatched AS (
    SELECT 'registry_scrapes' AS source_table, trial_id AS trial_key
    FROM (SELECT DISTINCT * FROM registry_scrapes)
    ANTI JOIN trial_records ON scrape_key = trial_id
    UNION ALL
    SELECT 'manual_trials', trialid FROM latest_reviews ANTI JOIN trial_records USING (trialid)
    UNION ALL
    SELECT 'manual_results', trialid FROM latest_findings ANTI JOIN trial_records USING (trialid)
)
SELECT
    source_table, trial_key,
    count(*) AS n_rows,
    coalesce(any_value(trn) IN (SELECT trn FROM clean_registrations), false) AS is_known_number
FROM unmatched
LEFT JOIN normal_forms ON raw_number = trial_key
GROUP BY source_table, trial_key
