-- Admissions with at least one infection line.
SELECT DISTINCT subject_id, hadm_id FROM infection_diagnoses
