WITH orphans AS (
    FROM deduplicate_results WHERE origin = 'manual' AND id IS NULL AND trn IS NOT NULL
),
lookup_keys AS (
    SELECT
        trn,
        translate(trim(trn, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS tidy,
        regexp_replace(
            CASE
                WHEN regexp_matches(tidy, 'EUCTR20\d{2}\W*0\d{5}\W*\d{2}')
                    THEN regexp_replace(tidy, '-[A-Z]{2}', '')
                ELSE tidy
            END,
            '^20',
            'EUCTR20'
        ) AS lookup_key
    FROM (SELECT trn FROM orphans UNION SELECT trn FROM deduplicate_registrations)
)
SELECT row_no, o.trn AS raw_number, min(r.trn) AS matched_trn, arg_min(r.id, r.trn) AS id
FROM (FROM orphans JOIN lookup_keys USING (trn)) o
LEFT JOIN (FROM deduplicate_registrations JOIN lookup_keys USING (trn)) r USING (lookup_key)
GROUP BY ALL
