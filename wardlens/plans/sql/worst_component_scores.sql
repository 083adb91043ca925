-- The highest score of each component in each admission.
SELECT
    subject_id, hadm_id,
    max(sofa_score) FILTER (sofa_component = 'renal_creatinine') AS renal_score,
    max(sofa_score) FILTER (sofa_component = 'liver_bilirubin') AS liver_score,
    max(sofa_score) FILTER (sofa_component = 'coag_platelets') AS coag_score,
    max(sofa_score) FILTER (sofa_component = 'resp_pao2') AS resp_score
FROM score_labs
GROUP BY ALL
