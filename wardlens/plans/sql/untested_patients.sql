-- ICU patients who have an infected admission without any scored lab.
SELECT DISTINCT subject_id
FROM icu_cohort
SEMI JOIN infection_diagnoses USING (hadm_id)
ANTI JOIN score_labs USING (hadm_id)
