WITH strata AS (SELECT unnest(['With Results', 'Without Results', 'Overall']) AS stratum),
members AS (
    SELECT *, unnest([if(has_results, 'With Results', 'Without Results'), 'Overall']) AS member_of
    FROM cohort_outcomes
)
SELECT
    stratum, variable, level, level_order,
    count(*) FILTER (member_of = stratum) AS n,
    100 * n / nullif(sum(n) OVER (PARTITION BY stratum, variable), 0) AS pct,
    NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3
FROM trial_levels JOIN members USING (id), strata
WHERE level IS NOT NULL
GROUP BY stratum, variable, level, level_order
UNION ALL
SELECT
    stratum, 'target_enrollment', 'all', 1, count(target_enrollment), NULL,
    quantile_cont(target_enrollment, 0.25),
    quantile_cont(target_enrollment, 0.5),
    quantile_cont(target_enrollment, 0.75)
FROM strata
LEFT JOIN members ON member_of = stratum
GROUP BY stratum
