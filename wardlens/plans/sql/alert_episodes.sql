-- Runs of an admission's alerts with at most 24 hours from one to the next.
WITH marked AS (
    SELECT *, coalesce(charttime > lag(charttime) OVER in_order + INTERVAL 24 HOUR, true) AS opens
    FROM score_labs
    WHERE sofa_score >= 2
    WINDOW in_order AS (PARTITION BY subject_id, hadm_id ORDER BY charttime)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY subject_id, hadm_id ORDER BY charttime) AS episode FROM marked
)
SELECT
    subject_id, hadm_id, min(charttime) AS episode_start, max(charttime) AS episode_end,
    count(DISTINCT labevent_id) AS alert_count, max(sofa_score) AS peak_score
FROM numbered
GROUP BY subject_id, hadm_id, episode
