SELECT DISTINCT ON (raw_number) raw_number, trn, registry, n_uses, n_tables, n_spellings
FROM (
    SELECT
        raw_number, trn,
        count(*) AS n_uses,
        count(DISTINCT source_table)::INT AS n_tables,
        count(*) OVER (PARTITION BY trn) AS n_spellings
    FROM number_uses
    GROUP BY raw_number, trn
)
LEFT JOIN registry_prefixes ON starts_with(trn, trn_prefix)
ORDER BY length(trn_prefix) DESC
