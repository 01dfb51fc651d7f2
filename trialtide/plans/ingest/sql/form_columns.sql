-- The cleaned column names of each export of the search form.
WITH RECURSIVE labels AS (
    SELECT
        file_name,
        len(fields) AS width,
        generate_subscripts(fields, 1)::INT AS position,
        regexp_replace(unnest(fields), '([a-z])([A-Z])', '\1_\2', 'g') AS label
    FROM csv_fields
    WHERE kind = 'searches' AND record_no = 2
),
stems AS (
    SELECT
        *,
        trim(lower(regexp_replace(label, '[^A-Za-z0-9]+', '_', 'g')), '_') AS words,
        coalesce(nullif(words, ''), 'x') AS stem
    FROM labels
),
renamed AS (
    SELECT file_name, width, list(stem ORDER BY position) AS names FROM stems GROUP BY ALL
    UNION ALL
    SELECT file_name, width, list_transform(names, lambda name, place: concat_ws(
        '_', name, nullif(len(list_filter(names[:place], lambda other: other = name)), 1)
    ))
    FROM renamed
    WHERE list_unique(names) < width
)
SELECT
    file_name, width, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
FROM renamed
WHERE list_unique(names) = width
