WITH unknown AS (
    SELECT trn, sum(n_uses)::BIGINT AS n_uses
    FROM trial_number_inventory
    ANTI JOIN deduplicate_registrations USING (trn)
    GROUP BY trn
),
folded AS (
    SELECT trn, translate(trn, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS upper
    FROM (SELECT trn FROM unknown UNION SELECT trn FROM deduplicate_registrations)
),
-- DuckDB's distance counts bytes, so one edit of a code point is spelled out for wider characters.
matches AS (
    SELECT u.trn, r.trn AS matched_trn, id, (a <> b)::INT AS distance
    FROM (SELECT trn, upper AS a FROM unknown JOIN folded USING (trn)) u
    JOIN (SELECT trn, id, upper AS b FROM deduplicate_registrations JOIN folded USING (trn)) r
        ON CASE
            WHEN abs(length(a) - length(b)) > 1 THEN false
            WHEN strlen(a || b) = length(a || b) THEN levenshtein(a, b) <= 1
            ELSE list_bool_or([
                a[:place] = b[:place] AND a[place + 1 + (length(a) >= length(b))::INT:]
                    = b[place + 1 + (length(b) >= length(a))::INT:]
                FOR place IN range(greatest(length(a), length(b)))
            ])
        END
    QUALIFY distance = min(distance) OVER (PARTITION BY u.trn)
)
SELECT
    trn AS unknown_number, matched_trn, id, distance, n_uses,
    count(DISTINCT id) OVER (PARTITION BY trn) AS n_trials,
    CASE n_trials WHEN 0 THEN 'none' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS status
FROM unknown
LEFT JOIN matches USING (trn)
