-- The fact built anew from the merged labs, without audit times, with how the feed changed each row.
WITH versions AS (
    SELECT *, (subject_id, hadm_id, itemid, charttime, valuenum, valueuom, flag) AS content FROM winning_versions
), earlier AS (
    SELECT labevent_id, content FROM versions WHERE moment = 'before'
)
SELECT DISTINCT ON (labevent_id)
    labevent_id, sha256(labevent_id::VARCHAR) AS fact_sofa_lab_sk, patient_sk, admission_sk, stay_sk,
    sha256(itemid || '|' || sofa_component) AS lab_component_sk, charttime, valuenum, sofa_score,
    CASE
        WHEN earlier.labevent_id IS NULL THEN 'inserted'
        WHEN earlier.content IS DISTINCT FROM versions.content THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM versions
LEFT JOIN earlier USING (labevent_id)
LEFT JOIN dim_stay USING (subject_id, hadm_id)
LEFT JOIN dim_patient USING (subject_id)
LEFT JOIN dim_admission USING (hadm_id)
WHERE moment = 'after'
ORDER BY
    abs(epoch(date_trunc('minute', intime)) - epoch(date_trunc('minute', charttime))) NULLS LAST,
    intime NULLS LAST,
    stay_id NULLS LAST
