WITH typed AS (
    SELECT
        folder, file_name, record_no,
        if(len(fields) = 11, fields, NULL) AS f,
        try_cast(regexp_extract(f[6], '^\d{1,18}$') AS BIGINT) AS pmid,
        try_cast(regexp_extract(f[9], '^\d{4}-\d\d-\d\d$') AS DATE) AS date_publication,
        try_cast(regexp_extract(f[10], '^\d{4}-\d\d-\d\d$') AS DATE) AS date_completion
    FROM csv_fields
    WHERE kind = 'results' AND record_no > 1
)
SELECT
    folder, file_name, record_no,
    CASE
        WHEN f IS NULL THEN 'malformed'
        WHEN f[6] IS NOT NULL AND pmid IS NULL
            OR f[9] IS NOT NULL AND date_publication IS NULL
            OR f[10] IS NOT NULL AND date_completion IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    f[1] AS trialid, f[2] AS search_type, f[3] AS pub_type, f[4] AS search_engine, f[5] AS doi,
    pmid, f[7] AS cord_id, f[8] AS url, date_publication, date_completion, f[11] AS comments
FROM typed
