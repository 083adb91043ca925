-- Rows, patients and rows with a null key in each of the seven cleaned tables.
SELECT 'PATIENTS_CLEAN' AS table_name, count(*) AS row_count, count(DISTINCT subject_id) AS patient_count,
    count(*) FILTER (subject_id IS NULL) AS null_key_rows
FROM patients_clean
UNION ALL
SELECT 'ADMISSIONS_CLEAN', count(*), count(DISTINCT subject_id),
    count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL)
FROM admissions_clean
UNION ALL
SELECT 'ICUSTAYS_CLEAN', count(*), count(DISTINCT subject_id),
    count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL OR stay_id IS NULL)
FROM icustays_clean
UNION ALL
SELECT 'DIAGNOSES_CLEAN', count(*), count(DISTINCT subject_id),
    count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL)
FROM diagnoses_clean
UNION ALL
SELECT 'INFECTION_DIAGNOSIS_CLEAN', count(*), count(DISTINCT subject_id),
    count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL)
FROM infection_diagnoses
UNION ALL
SELECT 'LABEVENTS_SOFA_CLEAN', count(*), count(DISTINCT subject_id),
    count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL)
FROM sofa_labs_clean
UNION ALL
SELECT 'ICU_COHORT_CLEAN', count(*), count(DISTINCT subject_id),
    count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL OR stay_id IS NULL)
FROM icu_cohort
