WITH cells AS (
    SELECT 'trials' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deduplicate_trials)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'registrations', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deduplicate_registrations)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'results', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM deduplicate_results)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    count(*) AS n_rows,
    count(*) FILTER (coalesce(cell, '') IN ('', 'NA')) AS n_missing,
    coalesce(sum(length(cell)) FILTER (cell <> 'NA'), 0)::BIGINT AS n_chars
FROM cells
GROUP BY ALL
