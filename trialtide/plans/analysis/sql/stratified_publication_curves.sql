SELECT
    *,
    1 - product(1 - n_event / n_risk) OVER (PARTITION BY variable, level ORDER BY time) AS incidence
FROM (
    SELECT
        variable, level, time,
        sum(count(*)) OVER (PARTITION BY variable, level ORDER BY time DESC)::BIGINT AS n_risk,
        count(*) FILTER (event) AS n_event,
        count(*) FILTER (NOT event) AS n_censor
    FROM route_times
    JOIN trial_levels USING (id)
    WHERE route = 'any' AND time >= 0
    GROUP BY variable, level, time
)
