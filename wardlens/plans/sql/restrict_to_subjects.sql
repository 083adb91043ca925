-- The cohort rows of each list's patients.
SELECT list_name, subject_id, hadm_id, stay_id, gender, anchor_age, admission_type, first_careunit, intime, outtime
FROM (SELECT DISTINCT * FROM patient_lists)
JOIN icu_cohort USING (subject_id)
