WITH tested AS (
    SELECT
        [
            true, is_pub_main, NOT is_included, trn <> 'no TRN found',
            rcd_auto IS NOT NULL, rcd_auto <= DATE '2020-06-30',
            r.date_publication IS NOT NULL, r.date_publication <= DATE '2020-08-15'
        ] AS tests
    FROM deduplicate_results r
    JOIN result_inclusion_flags USING (origin, row_no)
    LEFT JOIN deduplicate_trials t ON t.id = r.id
)
SELECT
    step, name,
    count(tests) FILTER (tests[step + 1]) AS n_passed,
    count(tests) FILTER (NOT tests[step + 1]) AS n_failed,
    count(tests) FILTER (tests[step + 1] IS NULL) AS n_missing
FROM (
    VALUES (0, 'all_results'), (1, 'is_pub_main'), (2, 'not_in_pp_analysis'), (3, 'has_trn'),
        (4, 'has_cd'), (5, 'has_cd_pp'), (6, 'has_pub_date'), (7, 'has_pub_date_pp')
) steps (step, name)
LEFT JOIN tested ON len(list_filter(tests[1:step], lambda passed: passed)) = step
GROUP BY ALL
