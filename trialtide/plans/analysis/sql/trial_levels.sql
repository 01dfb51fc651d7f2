-- Each cohort trial's level of every categorical variable.
SELECT
    id, 'phase' AS variable, phase AS level,
    dense_rank() OVER (ORDER BY phase NULLS LAST)::INT AS level_order
FROM analysis_cohort
UNION ALL SELECT id, 'registry', registry_label, registry_order FROM trial_category_labels
UNION ALL SELECT id, 'countries', country_label, country_order FROM trial_category_labels
