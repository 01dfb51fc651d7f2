WITH kept AS (
    SELECT * FROM latest_findings WHERE date_completion IS NULL OR doi <> '10.5555/void.0001'
)
SELECT
    'manual' AS origin, kept.row_no, id, if(id IS NULL, trialid, 'see `trials`') AS trn,
    search_type, pub_type, search_engine, doi, pmid, cord_id, url,
    date_publication, date_completion, comments
FROM kept
LEFT JOIN integrate_trials USING (trialid)
UNION ALL
SELECT
    'verified', row_no, NULL, 'no TRN found',
    'results_check', pub_type, NULL, doi, pmid, cord_id, url,
    try_cast(
        CASE
            WHEN regexp_full_match(date_publication, '\d{4}-\d\d-\d\d') THEN date_publication
            WHEN regexp_full_match(date_publication, '\d{4}-\d\d') THEN date_publication || '-01'
        END AS DATE
    ),
    date_completion, NULL
FROM latest_verified v
WHERE trn_1 IS NULL
    AND NOT EXISTS (FROM kept WHERE kept.doi IS NOT DISTINCT FROM v.doi)
    AND NOT EXISTS (FROM kept WHERE kept.pmid IS NOT DISTINCT FROM v.pmid)
