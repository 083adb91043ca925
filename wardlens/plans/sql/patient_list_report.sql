-- The four cohort questions for each named list.
WITH lists AS (SELECT list_name, list_distinct(list(subject_id)) AS ids FROM patient_lists GROUP BY ALL)
SELECT
    list_name,
    len(ids) AS members,
    (SELECT count(DISTINCT subject_id) FROM icu_cohort WHERE subject_id IN ids) AS icu_patients,
    (SELECT count(*) FROM sepsis_24h WHERE subject_id IN ids) AS sepsis_24h_stays,
    (
        SELECT count(DISTINCT subject_id)
        FROM profile_pairs
        WHERE partner_id < subject_id AND subject_id IN ids AND partner_id IN ids
    ) AS matched_patients,
    (SELECT count(*) FROM untested_patients WHERE subject_id IN ids) AS missing_labs,
    (SELECT count(*) FROM cohort_labs WHERE subject_id IN ids) AS total_labs,
    (SELECT avg(sofa_score) FROM cohort_labs WHERE subject_id IN ids) AS average_sofa
FROM lists
