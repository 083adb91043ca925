-- The three extracts as they are read back: empty text is null, and times are whole seconds.
SELECT
    'icu_cohort' AS extract_name, subject_id, hadm_id, stay_id, nullif(gender, '') AS gender,
    anchor_age::DOUBLE AS anchor_age, date_trunc('second', intime) AS intime, date_trunc('second', outtime) AS outtime
FROM icu_cohort
UNION ALL BY NAME
SELECT 'infections' AS extract_name, hadm_id, nullif(icd_code, '') AS icd_code, diagnosis_title
FROM infection_diagnoses
UNION ALL BY NAME
SELECT 'sofa_labs' AS extract_name, stay_id, date_trunc('second', charttime) AS charttime, sofa_score
FROM score_labs
JOIN nearest_stay USING (labevent_id)
