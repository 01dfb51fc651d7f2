WITH reviews AS (
    SELECT DISTINCT ON (snapshot_date, trialid)
        snapshot_date, trialid,
        [
            upper(clinical_trial::VARCHAR), upper(covid::VARCHAR), upper(withdrawn::VARCHAR),
            scd::VARCHAR, rcd::VARCHAR
        ] AS verdicts
    FROM manual_trials
    WHERE trialid IS NOT NULL
    ORDER BY row_no
),
steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
    FROM (SELECT DISTINCT snapshot_date FROM manual_trials)
    QUALIFY previous IS NOT NULL
),
compared AS (
    SELECT s.snapshot_date, s.trialid, older.verdicts AS was, newer.verdicts AS became
    FROM (FROM steps, (SELECT DISTINCT trialid FROM reviews)) s
    LEFT JOIN reviews older ON older.trialid = s.trialid AND older.snapshot_date = s.previous
    LEFT JOIN reviews newer ON newer.trialid = s.trialid AND newer.snapshot_date = s.snapshot_date
)
FROM (
    SELECT
        snapshot_date, trialid,
        unnest(['clinical_trial', 'covid', 'withdrawn', 'scd', 'rcd']) AS field,
        'changed' AS change, unnest(was) AS old_value, unnest(became) AS new_value
    FROM compared
    WHERE was IS NOT NULL AND became IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT snapshot_date, trialid, 'trialid', 'added', NULL, trialid
FROM compared
WHERE was IS NULL AND became IS NOT NULL
UNION ALL
SELECT snapshot_date, trialid, 'trialid', 'removed', trialid, NULL
FROM compared
WHERE was IS NOT NULL AND became IS NULL
