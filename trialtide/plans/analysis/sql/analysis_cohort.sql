SELECT
    id, t.trialid, t.source_register, date_registration, phase, countries,
    retrospective_registration,
    CASE
        WHEN regexp_full_match(target_enrollment, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(target_enrollment AS DOUBLE)
    END AS target_enrollment,
    rcd_auto, scd_auto, rcd_manual
FROM deduplicate_trials t
JOIN trial_records USING (id)
WHERE is_analysis_pop_cutoff_1 AND NOT is_dupe
