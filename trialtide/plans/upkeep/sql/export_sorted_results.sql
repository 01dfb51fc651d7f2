SELECT
    row_no,
    row_number() OVER (ORDER BY trialid NULLS LAST, date_publication DESC NULLS LAST, row_no)
        AS position,
    trialid,
    row_number() OVER (PARTITION BY trialid ORDER BY date_publication DESC NULLS LAST, row_no)
        AS n_result,
    count(*) OVER (PARTITION BY trialid) AS n_results,
    pub_type, doi, date_publication
FROM latest_findings
