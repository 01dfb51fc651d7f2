SELECT trialid, printf('tri%05d', row_number() OVER (ORDER BY round_no, row_no)) AS id, round_no
FROM (
    SELECT DISTINCT ON (trialid)
        trialid, row_no,
        CASE
            WHEN date_registration < DATE '2020-04-01' THEN 1
            WHEN date_registration < DATE '2020-06-01' THEN 2
            ELSE 3
        END AS round_no
    FROM ictrp_trials
    WHERE trialid IS NOT NULL
    ORDER BY round_no, row_no
)
