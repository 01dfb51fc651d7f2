SELECT
    id, trialid, title_key,
    count(*) OVER same_title AS n_trials,
    arg_min(id, row_no) OVER same_title AS first_id
FROM (
    SELECT
        r.*,
        translate(public_title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS title,
        trim(regexp_replace(title, '[^\p{L}0-9]+', ' ', 'g'), ' ') AS title_key
    FROM trial_records r
    JOIN deduplicate_trials t ON t.id = r.id AND NOT t.is_dupe
)
WHERE title_key <> ''
WINDOW same_title AS (PARTITION BY title_key)
QUALIFY n_trials > 1
