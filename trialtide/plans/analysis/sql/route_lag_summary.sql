WITH lags AS (
    SELECT
        segment, measure,
        CASE measure
            WHEN 'preprint_to_article' THEN date_publication_article - date_publication_preprint
            WHEN 'time_to_preprint' THEN time_publication_preprint
            ELSE time_publication_article
        END AS days
    FROM (
        VALUES ('both', 'preprint_to_article'), ('both', 'time_to_preprint'),
            ('both', 'time_to_article'), ('preprint_only', 'time_to_preprint'),
            ('preprint_only', 'follow_up'), ('article_only', 'time_to_article')
    ) measures (segment, measure)
    LEFT JOIN time_to_publication
        ON publication_preprint = (segment <> 'article_only')
        AND publication_article = (segment <> 'preprint_only')
)
SELECT
    segment, measure,
    count(days) AS n,
    round_even(10 * quantile_cont(days, 0.25), 0) / 10 AS q1,
    quantile_cont(days, 0.5) AS median,
    round_even(10 * quantile_cont(days, 0.75), 0) / 10 AS q3,
    quantile_cont(days, 0.75) - quantile_cont(days, 0.25) AS iqr
FROM lags
GROUP BY ALL
