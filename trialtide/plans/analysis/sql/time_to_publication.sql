SELECT * RENAME (completed AS date_completion)
FROM (
    SELECT
        id,
        coalesce(max(date_completion) FILTER (is_pub_main), rcd_auto) AS completed,
        DATE '2020-08-15' AS date_cutoff,
        min(date_publication) FILTER (is_pub_main)
            AS date_publication_any,
        date_publication_any IS NOT NULL AS publication_any,
        coalesce(date_publication_any, date_cutoff) - completed
            AS time_publication_any,
        min(date_publication) FILTER (pub_type = 'full_results_journal_article')
            AS date_publication_article,
        date_publication_article IS NOT NULL AS publication_article,
        coalesce(date_publication_article, date_cutoff) - completed
            AS time_publication_article,
        min(date_publication) FILTER (pub_type = 'full_results_preprint')
            AS date_publication_preprint,
        date_publication_preprint IS NOT NULL AS publication_preprint,
        coalesce(date_publication_preprint, date_cutoff) - completed
            AS time_publication_preprint,
        min(date_publication) FILTER (pub_type = 'summary_results')
            AS date_publication_summary,
        date_publication_summary IS NOT NULL AS publication_summary,
        coalesce(date_publication_summary, date_cutoff) - completed
            AS time_publication_summary,
        min(date_publication) FILTER (NOT contains(pub_type, 'other'))
            AS date_publication_any_w_interim,
        date_publication_any_w_interim IS NOT NULL AS publication_any_w_interim,
        coalesce(date_publication_any_w_interim, date_cutoff) - completed
            AS time_publication_any_w_interim
    FROM analysis_cohort
    LEFT JOIN (FROM result_inclusion_flags WHERE date_publication <= DATE '2020-08-15') USING (id)
    GROUP BY id, rcd_auto
)
