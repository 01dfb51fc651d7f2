-- The first export record of each trial, with its id and the id of its registry page.
SELECT
    printf('tri%05d', row_number() OVER (ORDER BY row_no)) AS id,
    *,
    CASE
        WHEN regexp_matches(trialid, 'EUCTR20\d{2}\W*0\d{5}\W*\d{2}')
            THEN nullif(regexp_extract(trialid, '(?s)EUCTR(.+)-\w\w', 1), '')
        ELSE trialid
    END AS scrape_key
FROM ictrp_trials
QUALIFY trialid IS NOT NULL AND row_no = min(row_no) OVER (PARTITION BY trialid)
