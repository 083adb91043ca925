-- Stays that have all three ids, each distinct row once.
SELECT DISTINCT * FROM icustays WHERE COLUMNS('_id$') IS NOT NULL
