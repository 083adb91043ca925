-- The patient dimension, without its audit times.
SELECT
    sha256(subject_id::VARCHAR) AS patient_sk,
    subject_id,
    max(COLUMNS(['gender', 'anchor_age', 'anchor_year', 'anchor_year_group', 'race']))
FROM icu_cohort
GROUP BY subject_id
