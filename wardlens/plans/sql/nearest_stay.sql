-- For each lab id, the best of all pairs of one of its rows and a stay of that row's admission.
SELECT DISTINCT ON (labevent_id)
    labevent_id,
    stay_id,
    abs(date_sub('minute', date_trunc('minute', intime), date_trunc('minute', charttime))) AS minutes_apart
FROM score_labs
LEFT JOIN icustays_clean USING (subject_id, hadm_id)
ORDER BY minutes_apart NULLS LAST, intime NULLS LAST, stay_id NULLS LAST
