-- Each cohort row with its admission's worst scores and their total.
SELECT
    subject_id, hadm_id, stay_id,
    worst.* EXCLUDE (subject_id, hadm_id),
    list_sum([0, renal_score, liver_score, coag_score, resp_score])::INT AS total_sofa_score
FROM icu_cohort
LEFT JOIN worst_component_scores AS worst USING (subject_id, hadm_id)
