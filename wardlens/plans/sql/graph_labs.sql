-- The lab nodes, without their ids.
SELECT stay_id, labevent_id, date_trunc('second', charttime) AS charttime, sofa_score
FROM score_labs
JOIN nearest_stay USING (labevent_id)
WHERE stay_id IS NOT NULL
