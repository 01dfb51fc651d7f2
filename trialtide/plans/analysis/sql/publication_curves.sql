WITH days AS (
    SELECT
        negative_rule, route, time,
        sum(count(*)) OVER (PARTITION BY negative_rule, route ORDER BY time DESC)::BIGINT AS n_risk,
        count(*) FILTER (event) AS n_event,
        count(*) FILTER (NOT event) AS n_censor
    FROM (
        SELECT 'drop' AS negative_rule, route, time, event FROM route_times WHERE time >= 0
        UNION ALL SELECT 'clamp', route, greatest(time, 0), event FROM route_times
    )
    GROUP BY negative_rule, route, time
),
curves AS (
    SELECT
        *,
        product(1 - n_event / n_risk) OVER so_far AS survival,
        1.959964 * sqrt(sum(n_event / nullif(n_risk * (n_risk - n_event), 0)) OVER so_far) AS margin
    FROM days
    WINDOW so_far AS (PARTITION BY negative_rule, route ORDER BY time)
)
SELECT
    * EXCLUDE margin,
    1 - survival AS incidence,
    if(survival > 0, 1 - least(1, survival * exp(margin)), NULL) AS incidence_lower,
    if(survival > 0, 1 - survival * exp(-margin), NULL) AS incidence_upper
FROM curves
