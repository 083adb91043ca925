-- The ten diagnoses that most of each unit's candidates have.
SELECT
    first_careunit,
    row_number() OVER (PARTITION BY first_careunit ORDER BY count(*) DESC, icd_code, icd_version)::INT AS unit_rank,
    icd_code, icd_version, diagnosis_title, count(*) AS stays, sum(died)::BIGINT AS deaths
FROM sepsis_analytics
JOIN (SELECT DISTINCT * FROM infection_diagnoses) USING (subject_id, hadm_id)
WHERE sepsis_candidate_flag = 1
GROUP BY first_careunit, icd_code, icd_version, diagnosis_title
QUALIFY unit_rank <= 10
