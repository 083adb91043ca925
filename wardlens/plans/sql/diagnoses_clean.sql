-- Diagnosis lines of a known admission, with the title of their code.
SELECT line.*, long_title AS diagnosis_title
FROM diagnoses_icd AS line
LEFT JOIN d_icd_diagnoses USING (icd_code, icd_version)
WHERE COLUMNS(['subject_id', 'hadm_id']) IS NOT NULL
