SELECT
    file_name, position, column_name,
    CASE
        WHEN count(cell) = 0 OR bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN count(try_cast(cell AS TIMESTAMP)) < count(cell) THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'))
            THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS n_values
FROM form_columns
LEFT JOIN form_cells USING (file_name, position, column_name)
GROUP BY file_name, position, column_name
