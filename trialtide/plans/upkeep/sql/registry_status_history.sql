WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY trial_id ORDER BY scraped_at, scrape_no) AS place,
        place - row_number() OVER (
            PARTITION BY trial_id, trial_status, relevant_comp_date ORDER BY scraped_at, scrape_no
        ) AS island
    FROM (SELECT DISTINCT * FROM registry_scrapes)
    WHERE trial_id IS NOT NULL AND scraped_at IS NOT NULL
)
SELECT
    trial_id,
    row_number() OVER history AS version,
    trial_status, relevant_comp_date,
    min(scraped_at) AS valid_from,
    lead(valid_from) OVER history AS valid_to,
    count(*) AS n_scrapes,
    relevant_comp_date - lag(relevant_comp_date) OVER history AS slip_days
FROM islands
GROUP BY trial_id, trial_status, relevant_comp_date, island
WINDOW history AS (PARTITION BY trial_id ORDER BY min(place))
