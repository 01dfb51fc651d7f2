WITH finds AS (
    SELECT
        trialid, search_type,
        unnest(['engine', 'strategy']) AS grain,
        unnest([search_engine, NULL]) AS search_engine
    FROM latest_findings
    WHERE trialid IS NOT NULL AND NOT regexp_matches(pub_type, 'other|interim')
)
SELECT
    grain, search_type, search_engine,
    count(*) AS n_results,
    count(DISTINCT trialid) AS n_trials,
    count(DISTINCT trialid) FILTER (n_groups = 1) AS n_sole_trials,
    n_trials / (SELECT count(DISTINCT trialid) FROM finds) AS coverage
FROM (
    SELECT
        *,
        count(DISTINCT [search_type, search_engine]) OVER (PARTITION BY grain, trialid) AS n_groups
    FROM finds
)
GROUP BY grain, search_type, search_engine
