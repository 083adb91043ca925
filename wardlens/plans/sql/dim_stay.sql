-- The stay dimension, without its audit times.
SELECT
    sha256(stay_id::VARCHAR) AS stay_sk,
    stay_id, subject_id, hadm_id, first_careunit, last_careunit, intime, outtime, los
FROM icu_cohort
