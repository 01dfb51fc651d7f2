SELECT
    source_register,
    count(*) AS n_published,
    count(*) FILTER (time_publication_any < 0) AS n_negative,
    avg(time_publication_any) FILTER (time_publication_any >= 0) AS mean_days,
    row_number() OVER (ORDER BY mean_days NULLS LAST, source_register NULLS LAST)::INT AS display_order
FROM time_to_publication
JOIN analysis_cohort USING (id)
WHERE publication_any
GROUP BY source_register
