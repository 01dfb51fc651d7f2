SELECT
    count(*) AS n_responses,
    min(start_date) AS search_start,
    max(end_date) AS search_end,
    search_start::DATE AS first_day,
    search_end::DATE AS last_day
FROM read_survey_export
WHERE finished AND progress = 100
