-- Patients who hold a code, on a stay with a lab of the worst grade, that a patient of lower id holds too.
WITH held AS (
    SELECT DISTINCT subject_id, icd_code FROM graph_lab_paths JOIN graph_infections USING (stay_id) WHERE sofa_score = 4
)
SELECT DISTINCT patient.subject_id
FROM held AS patient
JOIN held AS partner USING (icd_code)
WHERE partner.subject_id < patient.subject_id
