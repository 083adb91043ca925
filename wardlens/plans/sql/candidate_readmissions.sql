-- Each ICU admission that ended alive, paired with all later ones of its patient; the earliest stays.
WITH known AS (
    SELECT subject_id, hadm_id, max(admittime) AS admittime, max(dischtime) AS dischtime, max(deathtime) AS deathtime,
        max(sepsis_candidate_flag) AS flag
    FROM admissions_clean
    LEFT JOIN (SELECT subject_id, hadm_id, sepsis_candidate_flag FROM sepsis_analytics) USING (subject_id, hadm_id)
    GROUP BY ALL
)
SELECT
    own.subject_id, own.hadm_id, own.dischtime, own.flag AS sepsis_candidate_flag,
    later.hadm_id AS next_hadm_id,
    if(later.hadm_id IS NULL, NULL, coalesce(later.flag, 0)) AS next_candidate_flag,
    (later.admittime::DATE - own.dischtime::DATE)::INT AS days_to_next,
    if(days_to_next <= 30, 1, 0) AS readmitted_30d
FROM known AS own
LEFT JOIN known AS later
    ON later.subject_id = own.subject_id AND later.hadm_id <> own.hadm_id AND later.admittime > own.dischtime
WHERE own.flag IS NOT NULL AND own.dischtime IS NOT NULL AND own.deathtime IS NULL
QUALIFY row_number() OVER (PARTITION BY own.subject_id, own.hadm_id ORDER BY later.admittime, later.hadm_id) = 1
