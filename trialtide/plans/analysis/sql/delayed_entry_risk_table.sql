SELECT
    route,
    day AS time,
    count(*) FILTER (day BETWEEN entry AND s.time) AS n_risk,
    count(*) FILTER (s.time <= day AND event) AS cum_events,
    count(*) FILTER (s.time <= day AND NOT event) AS cum_censored,
    count(*) FILTER (entry <= day) AS cum_entered
FROM (SELECT route, unnest(range(0, 211, 30)) AS day FROM route_names)
LEFT JOIN route_spells s USING (route)
GROUP BY route, day
