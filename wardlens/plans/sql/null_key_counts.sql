-- Rows that lack their own id, before and after cleaning.
SELECT
    'bronze' AS layer,
    (SELECT count(*) - count(subject_id) FROM patients) AS null_subject_ids,
    (SELECT count(*) - count(hadm_id) FROM admissions) AS null_hadm_ids,
    (SELECT count(*) - count(stay_id) FROM icustays) AS null_stay_ids
UNION ALL
SELECT
    'silver',
    (SELECT count(*) - count(subject_id) FROM patients_clean),
    (SELECT count(*) - count(hadm_id) FROM admissions_clean),
    (SELECT count(*) - count(stay_id) FROM icustays_clean)
