-- Patient rows that have an id, each distinct row once.
SELECT DISTINCT * FROM patients WHERE subject_id IS NOT NULL
