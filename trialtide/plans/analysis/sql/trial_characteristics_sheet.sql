SELECT
    variable, level, level_order,
    max(cell) FILTER (stratum = 'Overall') AS overall,
    max(cell) FILTER (stratum = 'With Results') AS with_results,
    max(cell) FILTER (stratum = 'Without Results') AS without_results
FROM (
    SELECT
        *,
        coalesce(
            printf(
                '%.0f (%.0f, %.0f)', round_even(median, 0), round_even(q1, 0), round_even(q3, 0)
            ),
            printf('%d (%.0f%%)', n, round_even(pct, 0))
        ) AS cell
    FROM trial_characteristics
)
GROUP BY ALL
