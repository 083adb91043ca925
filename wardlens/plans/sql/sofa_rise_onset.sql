-- The first time at which an infected admission's running total is 2 above its lowest earlier total.
WITH readings AS (
    SELECT subject_id, hadm_id, sofa_component, charttime, max(sofa_score) AS score
    FROM score_labs
    SEMI JOIN infected_admissions USING (subject_id, hadm_id)
    GROUP BY ALL
), steps AS (
    SELECT
        *,
        score - lag(score, 1, 0) OVER (PARTITION BY subject_id, hadm_id, sofa_component ORDER BY charttime) AS step
    FROM readings
), totals AS (
    SELECT DISTINCT subject_id, hadm_id, charttime, sum(step) OVER so_far::INT AS total
    FROM steps
    WINDOW so_far AS (PARTITION BY subject_id, hadm_id ORDER BY charttime)
), lows AS (
    SELECT *, min(total) OVER earlier AS low
    FROM totals
    WINDOW earlier AS (
        PARTITION BY subject_id, hadm_id ORDER BY charttime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT DISTINCT ON (subject_id, hadm_id)
    subject_id, hadm_id, charttime AS onset_time, low AS baseline_score, total AS onset_score
FROM lows
WHERE total >= low + 2
ORDER BY charttime
