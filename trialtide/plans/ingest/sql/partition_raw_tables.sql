WITH sheets AS (
    SELECT 'manual_trials' AS table_name, snapshot_date, row_no FROM manual_trials
    UNION ALL SELECT 'manual_results', snapshot_date, row_no FROM manual_results
    UNION ALL SELECT 'verified_results', snapshot_date, row_no FROM verified_results
),
newest AS (
    SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY snapshot_date) AS snapshot_no
    FROM sheets
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY table_name)
)
SELECT
    table_name,
    coalesce(max(snapshot_no), 0) AS n_snapshots,
    max(snapshot_date) AS snapshot_date,
    count(row_no) AS n_rows,
    min(row_no) AS first_row_no,
    max(row_no) AS last_row_no
FROM (VALUES ('manual_trials'), ('manual_results'), ('verified_results')) names (table_name)
LEFT JOIN newest USING (table_name)
GROUP BY table_name
