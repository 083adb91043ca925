-- The number of untested patients.
SELECT count(*) AS missing_labs FROM untested_patients
