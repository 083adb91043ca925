-- The admission dimension, without its audit times.
SELECT
    sha256(hadm_id::VARCHAR) AS admission_sk,
    hadm_id,
    max(COLUMNS([
        'admittime', 'dischtime', 'deathtime', 'admission_type', 'admission_location', 'discharge_location',
        'insurance', 'language', 'marital_status'
    ]))
FROM icu_cohort
GROUP BY hadm_id
