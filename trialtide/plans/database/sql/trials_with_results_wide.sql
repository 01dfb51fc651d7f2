WITH items AS (
    SELECT * EXCLUDE trn, row_number() OVER (PARTITION BY id ORDER BY row_no) AS k
    FROM deduplicate_results
    UNION ALL BY NAME
    SELECT id, trn, registry, n_trn AS k
    FROM deduplicate_registrations
    SEMI JOIN deduplicate_results USING (id)
)
SELECT
    id, sheet_row, trialid, is_dupe, is_analysis_pop_cutoff_1,
    max(trn) FILTER (slot = 1) AS trn_1,
    max(trn) FILTER (slot = 2) AS trn_2,
    max(trn) FILTER (slot = 3) AS trn_3,
    max(trn) FILTER (slot = 4) AS trn_4,
    max(trn) FILTER (slot = 5) AS trn_5,
    max(registry) FILTER (slot = 1) AS registry_1,
    max(registry) FILTER (slot = 2) AS registry_2,
    max(registry) FILTER (slot = 3) AS registry_3,
    max(registry) FILTER (slot = 4) AS registry_4,
    max(registry) FILTER (slot = 5) AS registry_5,
    max(pub_type) FILTER (slot = 1) AS pub_type_1,
    max(doi) FILTER (slot = 1) AS doi_1,
    max(pmid) FILTER (slot = 1) AS pmid_1,
    max(cord_id) FILTER (slot = 1) AS cord_id_1,
    max(url) FILTER (slot = 1) AS url_1,
    max(date_publication) FILTER (slot = 1) AS date_publication_1,
    max(date_completion) FILTER (slot = 1) AS date_completion_1,
    max(comments) FILTER (slot = 1) AS comments_results_1,
    max(pub_type) FILTER (slot = 2) AS pub_type_2,
    max(doi) FILTER (slot = 2) AS doi_2,
    max(pmid) FILTER (slot = 2) AS pmid_2,
    max(cord_id) FILTER (slot = 2) AS cord_id_2,
    max(url) FILTER (slot = 2) AS url_2,
    max(date_publication) FILTER (slot = 2) AS date_publication_2,
    max(date_completion) FILTER (slot = 2) AS date_completion_2,
    max(comments) FILTER (slot = 2) AS comments_results_2,
    max(pub_type) FILTER (slot = 3) AS pub_type_3,
    max(doi) FILTER (slot = 3) AS doi_3,
    max(pmid) FILTER (slot = 3) AS pmid_3,
    max(cord_id) FILTER (slot = 3) AS cord_id_3,
    max(url) FILTER (slot = 3) AS url_3,
    max(date_publication) FILTER (slot = 3) AS date_publication_3,
    max(date_completion) FILTER (slot = 3) AS date_completion_3,
    max(comments) FILTER (slot = 3) AS comments_results_3,
    max(pub_type) FILTER (slot = 4) AS pub_type_4,
    max(doi) FILTER (slot = 4) AS doi_4,
    max(pmid) FILTER (slot = 4) AS pmid_4,
    max(cord_id) FILTER (slot = 4) AS cord_id_4,
    max(url) FILTER (slot = 4) AS url_4,
    max(date_publication) FILTER (slot = 4) AS date_publication_4,
    max(date_completion) FILTER (slot = 4) AS date_completion_4,
    max(comments) FILTER (slot = 4) AS comments_results_4,
    max(pub_type) FILTER (slot = 5) AS pub_type_5,
    max(doi) FILTER (slot = 5) AS doi_5,
    max(pmid) FILTER (slot = 5) AS pmid_5,
    max(cord_id) FILTER (slot = 5) AS cord_id_5,
    max(url) FILTER (slot = 5) AS url_5,
    max(date_publication) FILTER (slot = 5) AS date_publication_5,
    max(date_completion) FILTER (slot = 5) AS date_completion_5,
    max(comments) FILTER (slot = 5) AS comments_results_5
FROM (SELECT *, ceil(k / 5)::BIGINT AS sheet_row, k - 5 * (sheet_row - 1) AS slot FROM items)
JOIN deduplicate_trials USING (id)
GROUP BY ALL
