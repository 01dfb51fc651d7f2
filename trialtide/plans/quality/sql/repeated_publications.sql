SELECT
    row_no, doi_key, trialid,
    count(*) OVER same_doi AS dupe_count,
    count(DISTINCT [trialid]) OVER same_doi AS n_trials,
    count(DISTINCT [pub_type, date_publication::VARCHAR, date_completion::VARCHAR])
        OVER same_doi > 1 AS has_conflict,
    row_no = min(row_no) OVER same_doi AS is_first
FROM (
    SELECT
        *,
        translate(trim(doi, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS doi_key
    FROM latest_findings
)
WHERE doi_key <> ''
WINDOW same_doi AS (PARTITION BY doi_key)
QUALIFY dupe_count > 1
