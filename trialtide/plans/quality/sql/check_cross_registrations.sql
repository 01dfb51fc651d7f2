WITH typed AS (
    SELECT
        row_no, trialid,
        unnest([1, 2, 3]) AS place,
        unnest([cross_reg_1, cross_reg_2, cross_reg_3]) AS entry,
        unnest([cross_reg_registry_1, cross_reg_registry_2, cross_reg_registry_3]) AS registry,
        unnest([cross_reg_source_1, cross_reg_source_2, cross_reg_source_3]) AS source
    FROM latest_reviews
),
entries AS (
    SELECT 'manual_trials' AS source_table, row_no, trialid, place, entry, trn
    FROM typed
    LEFT JOIN normal_forms ON raw_number = entry
    WHERE coalesce(entry, registry, source) IS NOT NULL
    UNION ALL
    SELECT
        'ictrp_trials', row_no, trialid,
        generate_subscripts(items, 1), unnest(items), unnest(items)
    FROM (SELECT *, string_split(cross_registrations, '; ') AS items FROM ictrp_trials)
    WHERE cross_registrations <> 'None'
)
FROM (
    SELECT
        source_table, row_no, trialid, place::INT AS place, entry,
        CASE
            WHEN coalesce(trn, '') = '' THEN 'no_number'
            WHEN regexp_matches(trn, '[;,\s]') THEN 'stray_characters'
            WHEN source_table = 'ictrp_trials' AND (
                starts_with(trn, '20')
                OR regexp_matches(trn, 'EUCTR20\d{2}\W*0\d{5}\W*\d{2}')
                AND regexp_matches(trn, '-[A-Z]{2}')
            ) THEN 'not_normalised'
            WHEN NOT EXISTS (FROM registry_prefixes WHERE starts_with(trn, trn_prefix))
                THEN 'unknown_registry'
        END AS problem
    FROM entries
)
WHERE problem IS NOT NULL
