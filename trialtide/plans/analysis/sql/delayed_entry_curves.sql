WITH days AS (
    SELECT
        route, day AS time,
        count(*) FILTER (entry = day) AS n_enter,
        count(*) FILTER (day BETWEEN entry AND s.time) AS n_risk,
        count(*) FILTER (s.time = day AND event) AS n_event,
        count(*) FILTER (s.time = day AND NOT event) AS n_censor
    FROM (SELECT DISTINCT route, unnest([entry, time]) AS day FROM route_spells)
    JOIN route_spells s USING (route)
    GROUP BY route, day
),
curves AS (
    SELECT
        *,
        product(1 - n_event / n_risk) OVER so_far AS survival,
        1.959964 * sqrt(sum(n_event / nullif(n_risk * (n_risk - n_event), 0)) OVER so_far) AS margin
    FROM days
    WINDOW so_far AS (PARTITION BY route ORDER BY time)
)
SELECT
    * EXCLUDE margin,
    1 - survival AS incidence,
    if(survival > 0, 1 - least(1, survival * exp(margin)), NULL) AS incidence_lower,
    if(survival > 0, 1 - survival * exp(-margin), NULL) AS incidence_upper
FROM curves
