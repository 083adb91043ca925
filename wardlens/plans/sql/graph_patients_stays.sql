-- Each edge from a patient to a stay. A node takes its properties from its least cohort row.
WITH patient AS (
    SELECT DISTINCT ON (subject_id) subject_id, gender, anchor_age::DOUBLE AS age
    FROM icu_cohort
    ORDER BY gender NULLS FIRST, age NULLS FIRST
), stay AS (
    SELECT DISTINCT ON (stay_id)
        stay_id, hadm_id, date_trunc('second', intime) AS intime, date_trunc('second', outtime) AS outtime
    FROM icu_cohort
    ORDER BY 2, 3 NULLS FIRST, 4 NULLS FIRST
)
SELECT *
FROM (SELECT DISTINCT subject_id, stay_id FROM icu_cohort)
JOIN patient USING (subject_id)
JOIN stay USING (stay_id)
