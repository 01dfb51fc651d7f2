SELECT
    combination, n_routes,
    count(*) AS n_trials,
    row_number() OVER (ORDER BY n_trials DESC, combination)::INT AS display_order
FROM (
    SELECT
        coalesce(string_agg(route, ' + ' ORDER BY route <> 'Preprint', route), 'None')
            AS combination,
        count(route)::INT AS n_routes
    FROM trial_route_sets
    GROUP BY id
)
GROUP BY combination, n_routes
