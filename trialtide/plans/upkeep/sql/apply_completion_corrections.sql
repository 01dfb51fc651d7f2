SELECT
    id, trialid,
    if(n = 1, c.rcd, rcd_auto) AS rcd,
    if(n = 1, c.scd, scd_auto) AS scd,
    CASE WHEN n = 1 THEN 'updated' WHEN n > 1 THEN 'ambiguous' ELSE 'untouched' END AS outcome
FROM integrate_trials
LEFT JOIN (
    SELECT trialid, count(*) AS n, max(rcd) AS rcd, max(scd) AS scd
    FROM latest_reviews
    WHERE rcd IS NOT NULL
    GROUP BY trialid
) c USING (trialid)
