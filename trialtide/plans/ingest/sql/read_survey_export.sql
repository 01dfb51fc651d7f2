SELECT
    file_name, record_no,
    max(cell) FILTER (column_name = 'response_id') AS response_id,
    max(cell) FILTER (column_name = 'searcher') AS searcher,
    max(cell) FILTER (column_name = 'trial_id') AS trial_id,
    max(cell) FILTER (column_name = 'results_found') AS results_found,
    max(moment) FILTER (column_name = 'start_date') AS start_date,
    max(moment) FILTER (column_name = 'end_date') AS end_date,
    max(number) FILTER (column_name = 'progress') AS progress,
    max(flag) FILTER (column_name = 'finished') AS finished
FROM (
    SELECT
        *,
        try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
            AS moment,
        try_cast(regexp_extract(cell, '^-?\d+(\.\d+)?$') AS DOUBLE) AS number,
        CASE lower(cell) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM form_cells
)
GROUP BY ALL
