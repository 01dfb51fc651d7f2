WITH RECURSIVE reach (id, other) AS (
    SELECT id, id FROM trial_records
    UNION
    SELECT reach.id, b.id
    FROM reach
    JOIN clean_registrations a ON a.id = reach.other
    JOIN clean_registrations b USING (trn)
)
SELECT
    reach.id,
    arg_min(other, precedence) AS cluster_primary,
    count(DISTINCT other) AS n_trials,
    count(DISTINCT trn) AS n_numbers
FROM reach
JOIN trial_precedence p ON p.id = other
LEFT JOIN clean_registrations r ON r.id = other
GROUP BY reach.id
