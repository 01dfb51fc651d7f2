SELECT DISTINCT ON (trial_id)
    trial_id, scrape_no, scraped_at, trial_status, relevant_comp_date,
    min(scraped_at) FILTER (tabular_results = 1 OR potential_other_results = 1)
        OVER (PARTITION BY trial_id) AS first_results_at
FROM registry_scrapes
WHERE trial_id IS NOT NULL AND scraped_at IS NOT NULL
ORDER BY scraped_at DESC, scrape_no DESC
