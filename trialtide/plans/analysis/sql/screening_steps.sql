-- Every trial at every screening step that it reaches, with the criterion's value.
SELECT *
FROM (
    SELECT
        id,
        unnest(range(9))::INT AS step,
        unnest([
            'ictrp_all', 'is_reg_2020', 'is_intervention', 'is_not_withdrawn', 'is_rcd_cutoff_1',
            'is_clinical_trial_manual', 'is_covid_manual', 'is_not_withdrawn_manual', 'is_not_dupe'
        ]) AS name,
        unnest([
            true, is_reg_2020, is_intervention, is_not_withdrawn, is_rcd_cutoff_1,
            is_clinical_trial_manual, is_covid_manual, is_not_withdrawn_manual, NOT is_dupe
        ]) AS value
    FROM deduplicate_trials
)
QUALIFY step <= coalesce(min(step) FILTER (value IS NOT TRUE) OVER (PARTITION BY id), step)
