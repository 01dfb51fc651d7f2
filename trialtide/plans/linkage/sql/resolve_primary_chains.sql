WITH RECURSIVE walk AS (
    SELECT id, dupe_primary, dupe_primary AS root_id, 1 AS n_hops
    FROM deduplicate_trials
    WHERE is_dupe
    UNION ALL
    SELECT walk.id, walk.dupe_primary, t.dupe_primary, n_hops + 1
    FROM walk
    JOIN deduplicate_trials t ON t.id = walk.root_id AND t.is_dupe
)
SELECT DISTINCT ON (id) * FROM walk ORDER BY n_hops DESC
