WITH daily AS (
    SELECT variable, level, 1 - coalesce(max(incidence) FILTER (time <= day), 0) AS survival
    FROM stratified_publication_curves, range(120) days (day)
    GROUP BY variable, level, day
)
SELECT
    variable, level,
    sum(n_event + n_censor)::BIGINT AS n_trials,
    sum(n_event)::BIGINT AS n_events,
    min(time) FILTER (1 - incidence <= 0.75 + 1e-9) AS q1_days,
    min(time) FILTER (1 - incidence <= 0.5 + 1e-9) AS median_days,
    (
        SELECT sum(survival)
        FROM daily
        WHERE daily.variable = c.variable AND daily.level IS NOT DISTINCT FROM c.level
    ) AS restricted_mean_days
FROM stratified_publication_curves c
GROUP BY variable, level
