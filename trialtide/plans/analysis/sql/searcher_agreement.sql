WITH answers AS (
    SELECT DISTINCT ON (searcher, trial_id) searcher, trial_id, (results_found = 'Yes')::INT AS yes
    FROM read_survey_export
    WHERE finished AND progress = 100 AND results_found IN ('Yes', 'No')
    ORDER BY end_date DESC NULLS LAST, file_name DESC, record_no DESC
)
SELECT searcher, n_pairs, n_agree, (n_agree / n_pairs - chance) / nullif(1 - chance, 0) AS kappa
FROM (
    SELECT
        own.searcher,
        count(*) AS n_pairs,
        count(*) FILTER (own.yes = other.yes) AS n_agree,
        avg(own.yes) * avg(other.yes) + avg(1 - own.yes) * avg(1 - other.yes) AS chance
    FROM answers own
    JOIN answers other ON other.trial_id = own.trial_id AND other.searcher <> own.searcher
    GROUP BY own.searcher
)
