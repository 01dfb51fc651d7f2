SELECT
    'whole_row' AS rule, row_no, trialid,
    count(*) OVER alike AS dupe_count,
    min(row_no) OVER alike AS first_row_no
FROM ictrp_trials
WINDOW alike AS (
    PARTITION BY trialid, source_register, date_registration, study_type, public_title,
        recruitment_status, cross_registrations, target_enrollment, phase, countries,
        retrospective_registration
)
QUALIFY dupe_count > 1
UNION ALL
SELECT 'trial_key', row_no, trialid, count(*) OVER alike AS dupe_count, min(row_no) OVER alike
FROM ictrp_trials
WINDOW alike AS (PARTITION BY trialid, source_register)
QUALIFY dupe_count > 1
