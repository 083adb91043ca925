-- Rows and summed scores of the fourteen published tables and the two views.
SELECT 'silver' AS layer, 'PATIENTS_CLEAN' AS object_name, count(*) AS row_count, NULL::BIGINT AS score_sum
FROM patients_clean
UNION ALL SELECT 'silver', 'ADMISSIONS_CLEAN', count(*), NULL FROM admissions_clean
UNION ALL SELECT 'silver', 'ICUSTAYS_CLEAN', count(*), NULL FROM icustays_clean
UNION ALL SELECT 'silver', 'DIAGNOSES_CLEAN', count(*), NULL FROM diagnoses_clean
UNION ALL SELECT 'silver', 'INFECTION_DIAGNOSIS_CLEAN', count(*), NULL FROM infection_diagnoses
UNION ALL SELECT 'silver', 'LABEVENTS_SOFA_CLEAN', count(*), NULL FROM sofa_labs_clean
UNION ALL SELECT 'silver', 'ICU_COHORT_CLEAN', count(*), NULL FROM icu_cohort
UNION ALL SELECT 'gold', 'DIM_PATIENT', count(*), NULL FROM dim_patient
UNION ALL SELECT 'gold', 'DIM_ADMISSION', count(*), NULL FROM dim_admission
UNION ALL SELECT 'gold', 'DIM_STAY', count(*), NULL FROM dim_stay
UNION ALL SELECT 'gold', 'DIM_LAB_COMPONENT', count(*), NULL FROM dim_lab_component
UNION ALL SELECT 'gold', 'FACT_SOFA_LAB', count(*), coalesce(sum(sofa_score), 0)::BIGINT FROM star_schema_build
UNION ALL
SELECT 'gold', 'SOFA_STAY_SUMMARY', count(*), coalesce(sum(total_sofa_score), 0)::BIGINT FROM sofa_stay_summary
UNION ALL
SELECT 'gold', 'SEPSIS_CANDIDATES', count(*), coalesce(sum(total_sofa_score), 0)::BIGINT FROM sepsis_candidates
UNION ALL
SELECT 'views', 'V_SEPSIS_ANALYTICS', count(*), coalesce(sum(total_sofa_score), 0)::BIGINT FROM sepsis_analytics
UNION ALL
SELECT 'views', 'V_SOFA_LAB_ANALYTICS', count(*), coalesce(sum(sofa_score), 0)::BIGINT FROM sofa_lab_analytics
