WITH listed AS (
    SELECT DISTINCT id, trim(unnest(string_split(countries, ',')), ' ') AS country
    FROM analysis_cohort
),
credits AS (
    SELECT country, has_results, count(*) OVER (PARTITION BY id) AS k
    FROM cohort_outcomes
    LEFT JOIN (FROM listed WHERE country NOT IN ('', 'No Country Given')) USING (id)
)
SELECT
    country,
    count(*) AS n_trials,
    count(*) FILTER (k > 1) AS n_multinational,
    count(*) FILTER (has_results) AS n_trials_with_results,
    n_trials_with_results / n_trials AS rate,
    sum(1 / k) AS weighted_trials
FROM credits
GROUP BY country
