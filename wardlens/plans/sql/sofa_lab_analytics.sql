-- The fact joined to its four dimensions through its surrogate keys.
SELECT
    labevent_id, fact.subject_id, fact.hadm_id, fact.itemid, fact.sofa_component, charttime, valuenum, sofa_score,
    gender, anchor_age, race, admission_type, admission_location, insurance, stay_id, first_careunit, intime,
    item.valueuom AS component_uom
FROM star_schema_build AS fact
LEFT JOIN dim_patient USING (patient_sk)
LEFT JOIN dim_admission USING (admission_sk)
LEFT JOIN (SELECT stay_sk, stay_id, max(COLUMNS(['first_careunit', 'intime'])) FROM dim_stay GROUP BY ALL)
    USING (stay_sk)
LEFT JOIN dim_lab_component AS item USING (lab_component_sk)
