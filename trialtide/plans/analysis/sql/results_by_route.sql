SELECT breakdown, route, level, count(*) AS n_results
FROM (
    SELECT
        CASE pub_type
            WHEN 'full_results_preprint' THEN 'Full Preprint'
            WHEN 'full_results_journal_article' THEN 'Full Journal Article'
            WHEN 'summary_results' THEN 'Registry Results'
        END AS route,
        unnest(['route', 'country', 'registration']) AS breakdown,
        unnest([
            'all',
            if(contains(countries, ','), 'Multinational', countries),
            CASE retrospective_registration
                WHEN true THEN 'Retrospective'
                WHEN false THEN 'Prospective'
            END
        ]) AS level
    FROM included_results
    JOIN analysis_cohort USING (id)
)
GROUP BY ALL
