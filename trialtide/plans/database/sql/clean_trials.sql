SELECT
    id, i.row_no, i.trialid, i.source_register, rcd_auto, scd_auto, rcd_manual,
    coalesce(study_type IN ('Interventional', 'Prevention'), false) AS is_intervention,
    date_registration >= DATE '2020-01-01' AS is_reg_2020,
    NOT regexp_matches(public_title, 'Cancelled|Retracted due to')
        AND trial_status IS DISTINCT FROM 'Withdrawn'
        AND recruitment_status IS DISTINCT FROM 'Withdrawn' AS is_not_withdrawn,
    is_intervention AND is_reg_2020 AND is_not_withdrawn AS is_eligible_study,
    coalesce(rcd_auto < DATE '2020-07-01', false) AS is_rcd_cutoff_1,
    tabular_results = 1 OR potential_other_results = 1 AS has_auto_reg_results_cutoff_1,
    is_eligible_study AND (is_rcd_cutoff_1 OR has_auto_reg_results_cutoff_1)
        AS is_searched_cutoff_1,
    clinical_trial AS is_clinical_trial_manual,
    covid AS is_covid_manual,
    NOT withdrawn AS is_not_withdrawn_manual,
    rcd_manual < DATE '2020-07-01' AS is_rcd_cutoff_1_manual,
    is_eligible_study AND is_rcd_cutoff_1 AND clinical_trial AND covid AND NOT withdrawn
        AS is_analysis_pop_cutoff_1
FROM integrate_trials i
JOIN trial_records USING (id)
