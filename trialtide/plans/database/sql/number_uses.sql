-- Every cell of the sources that holds a single trial number, with its normal form.
SELECT
    source_table,
    raw_number,
    regexp_replace(
        CASE
            WHEN regexp_matches(raw_number, 'EUCTR20\d{2}\W*0\d{5}\W*\d{2}')
                THEN regexp_replace(raw_number, '-[A-Z]{2}', '')
            ELSE raw_number
        END,
        '^20',
        'EUCTR20'
    ) AS trn
FROM (
    SELECT 'ictrp_trials' AS source_table, trialid AS raw_number FROM ictrp_trials
    UNION ALL SELECT 'registry_scrapes', trial_id FROM registry_scrapes
    UNION ALL
    SELECT 'manual_trials', unnest([trialid, cross_reg_1, cross_reg_2, cross_reg_3])
    FROM manual_trials
    UNION ALL SELECT 'manual_results', trialid FROM manual_results
    UNION ALL SELECT 'verified_results', unnest([trn_1, trn_2]) FROM verified_results
)
WHERE raw_number IS NOT NULL
