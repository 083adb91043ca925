-- Admissions that have both ids, without the clerical columns, each distinct row once.
SELECT DISTINCT * EXCLUDE (admit_provider_id, edregtime, edouttime, hospital_expire_flag)
FROM admissions
WHERE COLUMNS(['subject_id', 'hadm_id']) IS NOT NULL
