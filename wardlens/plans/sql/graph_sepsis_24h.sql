-- A stay's own first-day scores summed once per infection node, where they reach 2.
SELECT subject_id, stay_id, sum(sofa_score)::BIGINT AS total_24hr_sofa
FROM graph_lab_paths
JOIN graph_infections USING (stay_id)
WHERE charttime BETWEEN intime AND intime + INTERVAL 24 HOUR
GROUP BY ALL
HAVING total_24hr_sofa >= 2
