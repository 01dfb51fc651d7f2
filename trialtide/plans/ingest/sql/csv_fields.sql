-- The values of every record of both kinds of file; null where the quoting is broken.
SELECT
    kind, folder, file_name, record_no,
    CASE WHEN regexp_full_match(',' || csv_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
        nullif(nullif(trim(unquoted, e' \t'), ''), 'NA')
        FOR unquoted IN [
            replace(regexp_replace(field, '^,"?|"$', '', 'g'), '""', '"')
            FOR field IN regexp_extract_all(',' || csv_text, ',("([^"]|"")*"|[^",]*)')
        ]
    ] END AS fields
FROM (
    SELECT 'results' AS kind, * FROM result_csv_records
    UNION ALL BY NAME SELECT 'searches' AS kind, * FROM survey_csv_records
)
