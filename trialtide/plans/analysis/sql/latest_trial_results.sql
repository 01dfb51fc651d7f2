SELECT
    id, row_no, pub_type, doi, date_publication,
    row_number() OVER (
        PARTITION BY id, date_publication
        ORDER BY pub_type <> 'full_results_journal_article', pub_type <> 'full_results_preprint',
            pub_type <> 'summary_results', row_no
    ) AS rank
FROM deduplicate_results
WHERE id IS NOT NULL AND NOT regexp_matches(pub_type, 'other|interim')
QUALIFY date_publication IS NOT DISTINCT FROM max(date_publication) OVER (PARTITION BY id)
