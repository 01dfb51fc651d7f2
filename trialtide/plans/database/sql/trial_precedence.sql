-- All trials in the order in which they win against their duplicates.
SELECT
    id, trialid,
    if(preference IS NULL, NULL, registry) AS trialid_registry,
    row_number() OVER (ORDER BY preference NULLS LAST, row_no) AS precedence
FROM (
    SELECT DISTINCT ON (id) *
    FROM trial_records
    LEFT JOIN registry_prefixes ON starts_with(trialid, trn_prefix)
    ORDER BY length(trn_prefix) DESC
)
