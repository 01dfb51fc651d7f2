-- One row per cohort trial and route.
SELECT
    id,
    unnest(['any', 'article', 'preprint', 'summary']) AS route,
    unnest([
        time_publication_any, time_publication_article,
        time_publication_preprint, time_publication_summary
    ]) AS time,
    unnest([publication_any, publication_article, publication_preprint, publication_summary])
        AS event
FROM time_to_publication
