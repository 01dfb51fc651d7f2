SELECT
    id,
    row_number() OVER (PARTITION BY id ORDER BY is_listed, place) AS n_trn,
    source, trn, registry
FROM trial_numbers
