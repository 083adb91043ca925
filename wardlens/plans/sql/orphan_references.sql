-- For each foreign key: the child's rows, and those without a parent, split by whether the key is null.
WITH unmatched(child_table, parent_table, child_rows, null_key_rows, parentless_rows) AS (
    SELECT 'admissions', 'patients', (SELECT count(*) FROM admissions),
        count(*) FILTER (subject_id IS NULL), count(*)
    FROM admissions ANTI JOIN patients USING (subject_id)
    UNION ALL
    SELECT 'icustays', 'admissions', (SELECT count(*) FROM icustays),
        count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL), count(*)
    FROM icustays ANTI JOIN admissions USING (subject_id, hadm_id)
    UNION ALL
    SELECT 'diagnoses_icd', 'admissions', (SELECT count(*) FROM diagnoses_icd),
        count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL), count(*)
    FROM diagnoses_icd ANTI JOIN admissions USING (subject_id, hadm_id)
    UNION ALL
    SELECT 'labevents', 'admissions', (SELECT count(*) FROM labevents),
        count(*) FILTER (subject_id IS NULL OR hadm_id IS NULL), count(*)
    FROM labevents ANTI JOIN admissions USING (subject_id, hadm_id)
    UNION ALL
    SELECT 'diagnoses_icd', 'd_icd_diagnoses', (SELECT count(*) FROM diagnoses_icd),
        count(*) FILTER (icd_code IS NULL OR icd_version IS NULL), count(*)
    FROM diagnoses_icd ANTI JOIN d_icd_diagnoses USING (icd_code, icd_version)
    UNION ALL
    SELECT 'labevents', 'd_labitems', (SELECT count(*) FROM labevents),
        count(*) FILTER (itemid IS NULL), count(*)
    FROM labevents ANTI JOIN d_labitems USING (itemid)
)
SELECT * EXCLUDE (parentless_rows), parentless_rows - null_key_rows AS orphan_rows FROM unmatched
