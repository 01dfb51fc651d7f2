WITH folders AS (
    SELECT folder, max(snapshot) AS file_name, count(DISTINCT snapshot) AS n_snapshots
    FROM (
        SELECT
            folder,
            if(regexp_matches(file_name, '^20[0-9-]+_manual-results\.csv'), file_name, NULL)
                AS snapshot
        FROM result_csv_records
    )
    GROUP BY folder
)
SELECT
    folder, file_name, n_snapshots,
    count(record_no) AS n_records,
    count(*) FILTER (status = 'malformed') AS n_malformed,
    count(DISTINCT trialid) AS n_trials,
    max(date_publication) AS last_publication
FROM folders
LEFT JOIN read_result_files USING (folder, file_name)
GROUP BY ALL
