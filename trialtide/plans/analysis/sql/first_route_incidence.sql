WITH firsts AS (
    SELECT
        time_publication_any AS time,
        CASE
            WHEN date_publication_article = date_publication_any THEN 'article'
            WHEN date_publication_preprint = date_publication_any THEN 'preprint'
            WHEN date_publication_summary = date_publication_any THEN 'summary'
            ELSE 'unclassified'
        END AS route,
        count(*) AS n
    FROM time_to_publication
    WHERE publication_any
    GROUP BY ALL
),
days AS (
    SELECT time, n_risk, lag(survival, 1, 1) OVER (ORDER BY time) AS survival_before
    FROM publication_curves
    WHERE negative_rule = 'drop' AND route = 'any'
)
SELECT
    route, time, n_risk,
    coalesce(n, 0) AS n_event,
    sum(survival_before * n_event / n_risk) OVER (PARTITION BY route ORDER BY time) AS incidence
FROM (SELECT *, unnest(['article', 'preprint', 'summary', 'unclassified']) AS route FROM days)
LEFT JOIN firsts USING (route, time)
