-- Stays, candidates and mean score by care unit.
SELECT
    first_careunit, count(*) AS stays, sum(sepsis_candidate_flag)::BIGINT AS candidates,
    sum(total_sofa_score) / count(*) AS mean_score
FROM sepsis_analytics
GROUP BY ALL
