SELECT
    registry,
    count(*) AS n_reg,
    count(*) FILTER (has_results) AS n_results,
    n_results / n_reg AS prop_results,
    printf('%.1f%% (%d/%d)', round_even(1000 * n_results / n_reg, 0) / 10, n_results, n_reg)
        AS label,
    row_number() OVER (ORDER BY n_reg, registry NULLS LAST)::INT AS display_order
FROM deduplicate_registrations
JOIN cohort_outcomes USING (id)
GROUP BY registry
