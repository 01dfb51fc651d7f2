WITH RECURSIVE entries AS (
    SELECT *, row_number() OVER (ORDER BY origin, row_no) AS entry
    FROM (
        SELECT 'manual' AS origin, row_no, doi, pmid, cord_id FROM latest_findings
        UNION ALL SELECT 'verified', row_no, doi, pmid, cord_id FROM latest_verified
    )
),
identifiers AS (
    SELECT
        entry,
        unnest(['doi', 'pmid', 'cord_id']) AS kind,
        unnest([
            translate(trim(doi, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            pmid::VARCHAR,
            cord_id
        ]) AS identifier
    FROM entries
),
reach (entry, other) AS (
    SELECT entry, entry FROM entries
    UNION
    SELECT reach.entry, b.entry
    FROM reach
    JOIN identifiers a ON a.entry = reach.other AND a.identifier <> ''
    JOIN identifiers b USING (kind, identifier)
)
SELECT
    e.origin, e.row_no,
    arg_min(o.origin || ':' || o.row_no, other) AS publication_id,
    count(*) AS n_entries
FROM reach
JOIN entries e ON e.entry = reach.entry
JOIN entries o ON o.entry = reach.other
GROUP BY ALL
