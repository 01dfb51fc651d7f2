SELECT
    count(DISTINCT id) AS n_trials,
    regexp_replace(
        nullif(array_to_string(list_sort(list(DISTINCT time_publication_summary)), ', '), ''),
        '^(.*), ',
        '\1 and '
    ) AS days_text,
    regexp_replace(string_agg(DISTINCT registry, ', ' ORDER BY registry), '^(.*), ', '\1 and ')
        AS registries_text
FROM time_to_publication
LEFT JOIN deduplicate_registrations USING (id)
WHERE publication_summary
