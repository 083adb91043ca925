-- Labs that score 2 or more, with how the patient was admitted if the admission reached the ICU.
SELECT labevent_id, subject_id, sofa_score, admission_location, admission_type, sofa_component AS component
FROM score_labs
LEFT JOIN dim_admission USING (hadm_id)
WHERE sofa_score >= 2
