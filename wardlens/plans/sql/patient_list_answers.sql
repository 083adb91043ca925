-- The four questions for each named list, on the tables and on the graph.
WITH members AS (
    SELECT DISTINCT list_name, subject_id FROM patient_lists
), held AS (
    SELECT DISTINCT subject_id, icd_code FROM graph_lab_paths JOIN graph_infections USING (stay_id) WHERE sofa_score = 4
), septic AS (
    SELECT 'table' AS side, * FROM sepsis_24h UNION ALL SELECT 'graph', * FROM graph_sepsis_24h
), partners AS (
    SELECT 'table' AS side, subject_id, partner_id FROM profile_pairs
    UNION ALL
    SELECT 'graph', patient.subject_id, partner.subject_id FROM held AS patient JOIN held AS partner USING (icd_code)
), untested AS (
    SELECT 'table' AS side, subject_id FROM untested_patients
    UNION ALL
    SELECT 'graph', subject_id FROM graph_untested_paths
), labs AS (
    SELECT 'table' AS side, subject_id, gender, sofa_score FROM cohort_labs
    UNION ALL
    SELECT 'graph', subject_id, gender, sofa_score FROM graph_lab_paths
), asked AS (
    SELECT list_name, side, list(subject_id) AS ids
    FROM members, (VALUES ('table'), ('graph')) AS sides(side)
    GROUP BY ALL
)
SELECT
    list_name, side, 'sepsis_24h' AS question, subject_id, stay_id, NULL::VARCHAR AS gender,
    total_24hr_sofa AS answer, NULL::DOUBLE AS average_sofa
FROM septic JOIN members USING (subject_id)
UNION ALL
SELECT list_name, side, 'shared_profile', NULL, NULL, NULL, (
    SELECT count(DISTINCT subject_id) FROM partners
    WHERE partners.side = asked.side AND partner_id < subject_id AND subject_id IN ids AND partner_id IN ids
), NULL
FROM asked
UNION ALL
SELECT list_name, side, 'missing_labs', NULL, NULL, NULL, (
    SELECT count(*) FROM untested WHERE untested.side = asked.side AND subject_id IN ids
), NULL
FROM asked
UNION ALL
SELECT list_name, side, 'lab_stats', NULL, NULL, gender, count(*), avg(sofa_score)
FROM labs JOIN members USING (subject_id)
GROUP BY list_name, side, gender
