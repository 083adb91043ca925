-- The alerts of infected admissions.
SELECT labevent_id, subject_id, sofa_score, admission_location, admission_type, sofa_component AS component
FROM score_labs
SEMI JOIN infection_diagnoses USING (subject_id, hadm_id)
LEFT JOIN dim_admission USING (hadm_id)
WHERE sofa_score >= 2
