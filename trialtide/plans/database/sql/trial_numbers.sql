-- Each trial's distinct numbers, with where and in which place they were first given.
WITH entered AS (
    SELECT
        id, t.row_no,
        unnest([0, 1, 2, 3]) AS place,
        unnest([trialid, cross_reg_1, cross_reg_2, cross_reg_3]) AS raw_number,
        unnest(['ictrp', cross_reg_source_1, cross_reg_source_2, cross_reg_source_3]) AS source
    FROM trial_records t
    LEFT JOIN trial_reviews USING (trialid)
),
given AS (
    SELECT id, row_no, false AS is_listed, place, trn, source
    FROM entered
    JOIN normal_forms USING (raw_number)
    UNION ALL
    SELECT
        id, row_no, true,
        generate_subscripts(string_split(cross_registrations, '; '), 1),
        unnest(string_split(cross_registrations, '; ')),
        'ictrp'
    FROM trial_records
    WHERE cross_registrations <> 'None'
)
SELECT DISTINCT ON (id, trn) given.*, registry, preference
FROM given
LEFT JOIN registry_prefixes ON starts_with(trn, trn_prefix)
WHERE trn <> ''
ORDER BY is_listed, place, length(trn_prefix) DESC
