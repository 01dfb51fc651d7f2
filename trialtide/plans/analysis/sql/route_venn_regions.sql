WITH regions AS (
    SELECT range & 1 > 0 AS in_preprint, range & 2 > 0 AS in_article, range & 4 > 0 AS in_registry
    FROM range(1, 8)
),
trials AS (
    SELECT
        id,
        bool_or(route = 'Preprint') AS in_preprint,
        bool_or(route = 'Journal Article') AS in_article,
        bool_or(route = 'Registry Results') AS in_registry
    FROM trial_route_sets
    WHERE route IS NOT NULL
    GROUP BY id
)
SELECT
    in_preprint, in_article, in_registry,
    count(id) AS n_trials,
    n_trials / nullif((SELECT count(*) FROM trials), 0) AS share
FROM regions
LEFT JOIN trials USING (in_preprint, in_article, in_registry)
GROUP BY in_preprint, in_article, in_registry
