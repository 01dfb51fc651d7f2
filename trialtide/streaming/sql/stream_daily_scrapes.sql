SELECT
    scraped_at::DATE AS scrape_day,
    registry,
    count(*) AS n_scrapes,
    count(DISTINCT trial_id) AS n_records,
    count(*) FILTER (trial_status = 'Withdrawn') AS n_withdrawn,
    count(*) FILTER (tabular_results = 1 OR potential_other_results = 1) AS n_with_results
FROM (
    SELECT DISTINCT ON (scrape_no) *
    FROM registry_scrapes
    LEFT JOIN registry_prefixes
        ON starts_with(regexp_replace(trial_id, '^20', 'EUCTR20'), trn_prefix)
    ORDER BY length(trn_prefix) DESC
)
WHERE scraped_at IS NOT NULL
GROUP BY ALL
