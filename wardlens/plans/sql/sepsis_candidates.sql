-- Each summary row paired with each cohort row of its stay, and flagged.
SELECT *, infection_flag * (total_sofa_score >= 2)::INT AS sepsis_candidate_flag
FROM (
    SELECT
        subject_id, hadm_id, stay_id, intime, outtime, first_careunit, last_careunit,
        scores.* EXCLUDE (subject_id, hadm_id, stay_id),
        ((subject_id, hadm_id) IN (SELECT (subject_id, hadm_id) FROM infected_admissions))::INT AS infection_flag
    FROM sofa_stay_summary AS scores
    JOIN icu_cohort USING (subject_id, hadm_id, stay_id)
)
