-- Each stay's worst scores of its first 24 hours.
WITH worst AS (
    SELECT
        subject_id, hadm_id, stay_id,
        max(sofa_score) FILTER (sofa_component = 'renal_creatinine') AS renal_score,
        max(sofa_score) FILTER (sofa_component = 'liver_bilirubin') AS liver_score,
        max(sofa_score) FILTER (sofa_component = 'coag_platelets') AS coag_score,
        max(sofa_score) FILTER (sofa_component = 'resp_pao2') AS resp_score
    FROM icu_cohort
    LEFT JOIN labs_in_window USING (subject_id, hadm_id, stay_id)
    GROUP BY ALL
)
SELECT
    *,
    list_sum([0, renal_score, liver_score, coag_score, resp_score])::INT AS first_day_score,
    (first_day_score >= 2 AND (subject_id, hadm_id) IN (SELECT (subject_id, hadm_id) FROM infected_admissions))::INT
        AS early_candidate_flag
FROM worst
