WITH records AS (
    SELECT
        cluster_primary, id, precedence, date_registration, public_title, phase,
        CASE
            WHEN regexp_full_match(target_enrollment, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(target_enrollment AS DOUBLE)
        END AS enrollment,
        trial_status, rcd_auto, scd_auto
    FROM duplicate_clusters
    JOIN integrate_trials USING (id)
    JOIN trial_records USING (id)
    JOIN trial_precedence USING (id)
)
SELECT
    cluster_primary,
    count(*) AS n_trials,
    min(date_registration) AS date_registration,
    any_value(public_title ORDER BY precedence) AS public_title,
    any_value(phase ORDER BY precedence) AS phase,
    any_value(enrollment ORDER BY precedence) AS target_enrollment,
    any_value(trial_status ORDER BY precedence) AS trial_status,
    any_value(rcd_auto ORDER BY precedence) AS rcd_auto,
    any_value(scd_auto ORDER BY precedence) AS scd_auto,
    any_value(id ORDER BY precedence) FILTER (rcd_auto IS NOT NULL) AS rcd_from,
    nullif(concat_ws(
        ', ',
        if(count(DISTINCT phase) > 1, 'phase', NULL),
        if(count(DISTINCT enrollment) > 1, 'target_enrollment', NULL),
        if(count(DISTINCT trial_status) > 1, 'trial_status', NULL),
        if(count(DISTINCT rcd_auto) > 1, 'rcd_auto', NULL),
        if(count(DISTINCT scd_auto) > 1, 'scd_auto', NULL)
    ), '') AS conflicts
FROM records
GROUP BY cluster_primary
