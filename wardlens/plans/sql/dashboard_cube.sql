-- The headline figures for each subset of the four filters.
SELECT
    grouping(first_careunit, admission_type, gender, sepsis_candidate_flag)::INT AS rolled_up,
    first_careunit, admission_type, gender, sepsis_candidate_flag,
    count(*) AS stays, count(DISTINCT subject_id) AS patients, sum(died)::BIGINT AS deaths,
    sum(total_sofa_score) / count(*) AS mean_score
FROM sepsis_analytics
GROUP BY CUBE (first_careunit, admission_type, gender, sepsis_candidate_flag)
HAVING stays > 0
