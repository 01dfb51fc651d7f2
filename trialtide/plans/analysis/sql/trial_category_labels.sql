WITH grouped AS (
    SELECT
        id,
        if(count(trn) > 1, 'Cross-registered', max(registry)) AS registry,
        any_value(if(contains(countries, ','), 'Multinational', countries)) AS country
    FROM analysis_cohort
    LEFT JOIN deduplicate_registrations USING (id)
    GROUP BY id
),
lumped AS (
    SELECT
        id,
        CASE
            WHEN count(registry) OVER (PARTITION BY registry) BETWEEN 1 AND 2
                THEN 'Registries with <3 trials'
            ELSE registry
        END AS registry_label,
        CASE
            WHEN count(country) OVER (PARTITION BY country) BETWEEN 1 AND 4
                THEN 'Countries with <5 trials'
            ELSE country
        END AS country_label
    FROM grouped
),
registries AS (
    SELECT
        registry_label,
        row_number() OVER (
            ORDER BY registry_label <> 'Cross-registered',
                registry_label = 'Registries with <3 trials', count(*) DESC, registry_label
        )::INT AS registry_order
    FROM lumped
    WHERE registry_label IS NOT NULL
    GROUP BY registry_label
),
countries AS (
    SELECT
        country_label,
        row_number() OVER (
            ORDER BY country_label = 'No Country Given', country_label = 'Countries with <5 trials',
                country_label = 'Multinational', count(*) DESC, country_label
        )::INT AS country_order
    FROM lumped
    WHERE country_label IS NOT NULL
    GROUP BY country_label
)
SELECT id, registry_label, registry_order, country_label, country_order
FROM lumped
LEFT JOIN registries USING (registry_label)
LEFT JOIN countries USING (country_label)
