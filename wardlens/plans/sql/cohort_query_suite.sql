-- Both answers to each question for each trial cohort. A cohort holds the lowest ids, so a member's
-- partner of lower id is always a member too.
WITH findings(question, side, subject_id) AS (
    SELECT 'sepsis_24h', 'table', subject_id FROM sepsis_24h
    UNION ALL SELECT 'sepsis_24h', 'graph', subject_id FROM graph_sepsis_24h
    UNION ALL SELECT DISTINCT 'shared_profile', 'table', subject_id FROM profile_pairs WHERE partner_id < subject_id
    UNION ALL SELECT 'shared_profile', 'graph', subject_id FROM graph_matched_patients
    UNION ALL SELECT 'missing_labs', 'table', subject_id FROM untested_patients
    UNION ALL SELECT 'missing_labs', 'graph', subject_id FROM graph_untested_paths
    UNION ALL SELECT 'lab_stats', 'table', subject_id FROM cohort_labs
    UNION ALL SELECT 'lab_stats', 'graph', subject_id FROM graph_lab_paths
), asked AS (
    SELECT cohort_size, unnest(['sepsis_24h', 'shared_profile', 'missing_labs', 'lab_stats']) AS question
    FROM (SELECT unnest([100, 500, 1000, 5000]) AS cohort_size)
)
SELECT
    cohort_size,
    question,
    count(*) FILTER (side = 'table' AND pool_rank <= cohort_size) AS table_value,
    count(*) FILTER (side = 'graph' AND pool_rank <= cohort_size) AS graph_value,
    table_value = graph_value AS values_match
FROM asked
LEFT JOIN (SELECT question, side, pool_rank FROM findings JOIN subject_pool USING (subject_id)) USING (question)
GROUP BY cohort_size, question
