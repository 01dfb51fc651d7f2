SELECT
    route,
    count(*) FILTER (event) AS n_published,
    count(*) FILTER (time < 0) AS n_negative,
    count(*) FILTER (time < 0 AND event) AS n_negative_published,
    round_even(1000 * n_negative / nullif(n_published, 0), 0) / 10 AS pct_negative
FROM route_names
LEFT JOIN route_times USING (route)
GROUP BY route
