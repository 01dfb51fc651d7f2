WITH numbers AS (
    SELECT trn, count(id) AS n_trials
    FROM (
        SELECT trn, id FROM clean_registrations UNION SELECT trn, NULL FROM trial_number_inventory
    )
    GROUP BY trn
),
prefixed AS (
    SELECT DISTINCT ON (trn)
        trn, n_trials, trn_prefix, registry AS prefix_registry,
        CASE
            WHEN trn_prefix = 'NCT' THEN '\d{8}'
            WHEN trn_prefix = 'EUCTR' THEN '20\d{2}\W*0\d{5}\W*\d{2}(-[A-Z]{2})?'
            WHEN trn_prefix = 'CTRI/' THEN '\d{4}/\d{2}/\d+'
            WHEN trn_prefix = 'SLCTR/' THEN '\d{4}/\d+'
            WHEN trn_prefix = 'IRCT' THEN '\d+N\d+'
            WHEN trn_prefix = 'PER-' THEN '\d+-\d{2}'
            WHEN trn_prefix = 'RBR-' THEN '[0-9a-z]+'
            WHEN trn_prefix[1] IN ('J', 'j') THEN '-?[A-Za-z]{0,3}\d+'
            ELSE '\d+'
        END AS pattern
    FROM numbers
    LEFT JOIN registry_prefixes ON starts_with(trn, trn_prefix)
    ORDER BY length(trn_prefix) DESC
)
SELECT
    trn,
    CASE
        WHEN trn_prefix IS NULL THEN 'unknown'
        WHEN regexp_full_match(substr(trn, length(trn_prefix) + 1), pattern) THEN 'valid'
        ELSE 'malformed'
    END AS status,
    if(status = 'valid', prefix_registry, NULL) AS registry,
    prefix_registry,
    n_trials
FROM prefixed
