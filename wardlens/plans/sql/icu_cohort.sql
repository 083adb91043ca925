-- Each stay combined with every version of its admission and of its patient.
SELECT
    subject_id, hadm_id, stay_id,
    patient.* EXCLUDE (subject_id),
    admission.* EXCLUDE (subject_id, hadm_id),
    stay.* EXCLUDE (subject_id, hadm_id, stay_id)
FROM icustays_clean AS stay
LEFT JOIN admissions_clean AS admission USING (subject_id, hadm_id)
LEFT JOIN patients_clean AS patient USING (subject_id)
