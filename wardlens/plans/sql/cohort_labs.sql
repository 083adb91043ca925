-- Each cohort row paired with each scored lab of its admission.
SELECT stay.subject_id, gender, sofa_score FROM icu_cohort AS stay JOIN score_labs USING (hadm_id)
