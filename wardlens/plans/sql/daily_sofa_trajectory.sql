-- Each stay's score on each ICU day that has a lab.
WITH worst AS (
    SELECT
        subject_id, hadm_id, stay_id,
        (1 + (epoch_us(charttime) - epoch_us(intime)) // 86400000000)::INT AS icu_day,
        sofa_component,
        max(sofa_score) AS score
    FROM sepsis_analytics
    JOIN score_labs USING (subject_id, hadm_id)
    WHERE charttime >= intime AND (outtime IS NULL OR charttime <= outtime)
    GROUP BY ALL
), days AS (
    SELECT subject_id, hadm_id, stay_id, icu_day, sum(score)::INT AS day_score, count(*)::INT AS components_measured
    FROM worst
    GROUP BY ALL
)
SELECT *, day_score - lag(day_score) OVER (PARTITION BY subject_id, hadm_id, stay_id ORDER BY icu_day) AS score_change
FROM days
