-- Deaths per stay by screening result and total score.
SELECT
    sepsis_candidate_flag, total_sofa_score,
    count(*) AS stays, sum(died)::BIGINT AS deaths, deaths / stays AS death_rate
FROM sepsis_analytics
GROUP BY sepsis_candidate_flag, total_sofa_score
