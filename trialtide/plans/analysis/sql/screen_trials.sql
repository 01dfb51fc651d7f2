SELECT
    step, steps.name,
    count(id) FILTER (value) AS n_included,
    count(id) FILTER (NOT value) AS n_excluded,
    count(id) FILTER (value IS NULL) AS n_missing
FROM (
    VALUES (0, 'ictrp_all'), (1, 'is_reg_2020'), (2, 'is_intervention'), (3, 'is_not_withdrawn'),
        (4, 'is_rcd_cutoff_1'), (5, 'is_clinical_trial_manual'), (6, 'is_covid_manual'),
        (7, 'is_not_withdrawn_manual'), (8, 'is_not_dupe')
) steps (step, name)
LEFT JOIN screening_steps USING (step)
GROUP BY ALL
