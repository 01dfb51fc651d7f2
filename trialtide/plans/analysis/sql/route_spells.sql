SELECT route, greatest(date_registration - date_completion, 0) AS entry, time, event
FROM route_times
JOIN (SELECT id, date_completion FROM time_to_publication) USING (id)
JOIN analysis_cohort USING (id)
WHERE time >= entry
