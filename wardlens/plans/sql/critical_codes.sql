-- Each ICU patient's infection codes from admissions that have a lab of the worst grade.
SELECT DISTINCT stay.subject_id, icd_code
FROM icu_cohort AS stay
JOIN infection_diagnoses USING (hadm_id)
WHERE hadm_id IN (SELECT hadm_id FROM score_labs WHERE sofa_score = 4)
