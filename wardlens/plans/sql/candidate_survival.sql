-- Kaplan-Meier survival from each patient's first arrival.
WITH arrivals AS (
    SELECT subject_id, sepsis_candidate_flag, intime::DATE AS started, (max(intime) OVER ())::DATE AS closed
    FROM sepsis_analytics
    WHERE intime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id, hadm_id) = 1
), followed AS (
    SELECT sepsis_candidate_flag, coalesce(dod <= closed, false) AS died,
        (if(died, dod, closed) - started)::INT AS follow_up_day
    FROM arrivals
    LEFT JOIN (SELECT subject_id, max(dod) AS dod FROM patients_clean GROUP BY ALL) USING (subject_id)
    WHERE dod IS NULL OR dod >= started
), ends AS (
    SELECT sepsis_candidate_flag, follow_up_day,
        (sum(count(*)) OVER (PARTITION BY sepsis_candidate_flag ORDER BY follow_up_day DESC))::BIGINT AS at_risk,
        count(*) FILTER (died) AS deaths,
        count(*) FILTER (NOT died) AS censored
    FROM followed
    GROUP BY sepsis_candidate_flag, follow_up_day
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY sepsis_candidate_flag ORDER BY follow_up_day) AS survival
FROM ends
