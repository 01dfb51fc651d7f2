SELECT DISTINCT
    id,
    CASE pub_type
        WHEN 'full_results_preprint' THEN 'Preprint'
        WHEN 'full_results_journal_article' THEN 'Journal Article'
        WHEN 'summary_results' THEN 'Registry Results'
    END AS route
FROM included_results
