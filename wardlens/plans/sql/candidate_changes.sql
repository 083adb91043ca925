-- The stays whose total differs before and after the feed is merged.
WITH worst AS (
    SELECT subject_id, hadm_id, moment, sofa_component, max(sofa_score) AS score FROM winning_versions GROUP BY ALL
), totals AS (
    SELECT
        subject_id, hadm_id,
        coalesce(sum(score) FILTER (moment = 'before'), 0)::INT AS old_score,
        coalesce(sum(score) FILTER (moment = 'after'), 0)::INT AS new_score
    FROM worst
    GROUP BY ALL
)
SELECT
    subject_id, hadm_id, stay_id, old_score, new_score,
    CASE
        WHEN infection_flag = 0 OR (old_score >= 2) = (new_score >= 2) THEN 'score_only'
        WHEN new_score >= 2 THEN 'new_candidate'
        ELSE 'cleared'
    END AS change_type
FROM sepsis_analytics
JOIN totals USING (subject_id, hadm_id)
WHERE old_score <> new_score
