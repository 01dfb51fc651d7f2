WITH rescreened AS (
    SELECT
        id, t.trialid, s.trial_status, s.relevant_comp_date AS rcd,
        is_searched_cutoff_1 IS TRUE AS was_searched,
        (
            is_intervention AND is_reg_2020
            AND NOT regexp_matches(public_title, 'Cancelled|Retracted due to')
            AND s.trial_status IS DISTINCT FROM 'Withdrawn'
            AND recruitment_status IS DISTINCT FROM 'Withdrawn'
            AND (rcd < DATE '2020-10-01' OR tabular_results = 1 OR potential_other_results = 1)
            AND is_clinical_trial_manual IS NOT FALSE
            AND is_covid_manual IS NOT FALSE
            AND is_not_withdrawn_manual IS NOT FALSE
        ) IS TRUE AS is_due
    FROM deduplicate_trials t
    JOIN trial_records USING (id)
    LEFT JOIN (
        SELECT DISTINCT ON (trial_id) *
        FROM registry_scrapes
        WHERE scraped_at < TIMESTAMP '2020-10-01'
        ORDER BY scraped_at DESC, scrape_no DESC
    ) s ON s.trial_id = scrape_key
    WHERE NOT is_dupe
)
SELECT
    id, trialid, trial_status, rcd,
    count(pub_type) AS n_results,
    CASE
        WHEN NOT is_due THEN 'drop'
        WHEN bool_or(pub_type = 'full_results_journal_article') THEN 'done'
        WHEN count(pub_type) > 0 THEN 'follow_up'
        WHEN was_searched THEN 'search_again'
        ELSE 'first_search'
    END AS action
FROM rescreened
LEFT JOIN (SELECT id, pub_type FROM result_inclusion_flags WHERE is_pub_main) USING (id)
WHERE is_due OR was_searched
GROUP BY id, trialid, trial_status, rcd, is_due, was_searched
