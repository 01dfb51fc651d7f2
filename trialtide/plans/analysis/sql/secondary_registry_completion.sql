SELECT DISTINCT ON (trn)
    trn, id, rcd_auto, scraped_at,
    relevant_comp_date AS rcd_secondary,
    rcd_secondary IS NOT NULL AND rcd_secondary IS DISTINCT FROM rcd_auto AS is_discrepant,
    coalesce(rcd_secondary < DATE '2020-07-01', false) AS would_qualify
FROM completion_excluded_registrations
LEFT JOIN (FROM registry_scrapes WHERE scraped_at < TIMESTAMP '2020-07-01')
    ON trial_id = regexp_replace(trn, '^EUCTR', '')
WHERE is_secondary
ORDER BY scraped_at DESC, scrape_no DESC
