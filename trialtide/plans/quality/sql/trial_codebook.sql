WITH cells AS (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS frequency
    FROM (
        SELECT
            row_no,
            COLUMNS(* EXCLUDE (row_no, retrospective_registration, range))::VARCHAR,
            upper(retrospective_registration::VARCHAR) AS retrospective_registration
        FROM range(1)
        LEFT JOIN ictrp_trials ON true
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT
    column_name,
    count(row_no) - count(cell) AS n_missing,
    count(DISTINCT cell) + least(n_missing, 1) AS n_distinct,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
    max(frequency) AS top_count,
    min(length(cell))::INT AS min_length,
    max(length(cell))::INT AS max_length
FROM cells
GROUP BY column_name
