WITH days AS (
    SELECT
        route,
        count(*) AS leaving,
        sum(count(*)) OVER later AS n,
        sum(count(*) FILTER (retrospective_registration)) OVER later AS m,
        count(*) FILTER (event) AS d,
        count(*) FILTER (event AND retrospective_registration) AS seen
    FROM route_times
    JOIN analysis_cohort USING (id)
    WHERE time >= 0 AND retrospective_registration IS NOT NULL
    GROUP BY route, time
    WINDOW later AS (PARTITION BY route ORDER BY time DESC)
)
SELECT
    route,
    coalesce(sum(leaving), 0)::BIGINT AS n_trials,
    coalesce(sum(seen), 0)::BIGINT AS observed,
    coalesce(sum(d * m / n), 0) AS expected,
    coalesce(sum(d * (m / n) * (1 - m / n) * (n - d) / nullif(n - 1, 0)), 0) AS variance,
    (observed - expected) ** 2 / nullif(variance, 0) AS chi_square
FROM route_names
LEFT JOIN days USING (route)
GROUP BY route
