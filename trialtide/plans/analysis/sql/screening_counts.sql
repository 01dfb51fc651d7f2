SELECT step, name, value, count(*) AS n FROM screening_steps GROUP BY ALL
