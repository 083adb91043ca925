-- The fact table, without its audit times.
SELECT
    sha256(labevent_id::VARCHAR) AS fact_sofa_lab_sk, patient_sk, admission_sk, stay_sk, lab_component_sk,
    labevent_id, subject_id, hadm_id, itemid, sofa_component, charttime, valuenum, sofa_score, lab.valueuom, flag
FROM score_labs AS lab
JOIN nearest_stay USING (labevent_id)
LEFT JOIN (SELECT DISTINCT stay_id, stay_sk FROM dim_stay) USING (stay_id)
LEFT JOIN dim_patient USING (subject_id)
LEFT JOIN dim_admission USING (hadm_id)
LEFT JOIN dim_lab_component USING (itemid, sofa_component)
