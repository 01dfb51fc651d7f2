SELECT
    route,
    day AS time,
    count(*) FILTER (t.time >= day) AS n_risk,
    count(*) FILTER (t.time BETWEEN 0 AND day AND event) AS cum_events,
    count(*) FILTER (t.time BETWEEN 0 AND day AND NOT event) AS cum_censored
FROM (SELECT route, unnest(range(0, 211, 30)) AS day FROM route_names)
LEFT JOIN route_times t USING (route)
GROUP BY route, day
