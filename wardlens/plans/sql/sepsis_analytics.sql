-- One row per stay: the greatest value of each detail, the screening result, and death in hospital.
SELECT
    subject_id, hadm_id, stay_id,
    max(COLUMNS(['intime', 'outtime'])),
    max(COLUMNS(['first_careunit', 'last_careunit', 'los'])),
    max(COLUMNS(['gender', 'anchor_age', 'race'])),
    max(COLUMNS(['admission_type', 'insurance'])),
    max(COLUMNS('_(score|flag)$')),
    (count(deathtime) > 0)::INT AS died
FROM icu_cohort
JOIN (SELECT COLUMNS('_(id|score|flag)$') FROM sepsis_candidates) USING (subject_id, hadm_id, stay_id)
GROUP BY ALL
