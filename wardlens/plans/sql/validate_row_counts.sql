-- Row counts of the raw tables and the basic cleaned tables.
SELECT 'PATIENTS' AS table_name, 'bronze' AS layer, count(*) AS row_count FROM patients
UNION ALL SELECT 'ADMISSIONS', 'bronze', count(*) FROM admissions
UNION ALL SELECT 'DIAGNOSES_ICD', 'bronze', count(*) FROM diagnoses_icd
UNION ALL SELECT 'D_ICD_DIAGNOSES', 'bronze', count(*) FROM d_icd_diagnoses
UNION ALL SELECT 'LABEVENTS', 'bronze', count(*) FROM labevents
UNION ALL SELECT 'D_LABITEMS', 'bronze', count(*) FROM d_labitems
UNION ALL SELECT 'ICUSTAYS', 'bronze', count(*) FROM icustays
UNION ALL SELECT 'D_ITEMS', 'bronze', count(*) FROM d_items
UNION ALL SELECT 'PATIENTS_CLEAN', 'silver', count(*) FROM patients_clean
UNION ALL SELECT 'ADMISSIONS_CLEAN', 'silver', count(*) FROM admissions_clean
UNION ALL SELECT 'ICUSTAYS_CLEAN', 'silver', count(*) FROM icustays_clean
UNION ALL SELECT 'DIAGNOSES_CLEAN', 'silver', count(*) FROM diagnoses_clean
