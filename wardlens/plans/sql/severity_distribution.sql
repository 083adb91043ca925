-- Stays and candidates at each total score.
SELECT total_sofa_score, count(*) AS stays, sum(sepsis_candidate_flag)::BIGINT AS candidates
FROM sepsis_analytics
GROUP BY ALL
