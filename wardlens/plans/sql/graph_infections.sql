-- The infection nodes, without their ids.
SELECT stay_id, icd_code, diagnosis_title AS title
FROM infection_diagnoses
JOIN (SELECT DISTINCT stay_id, hadm_id FROM graph_patients_stays) USING (hadm_id)
