-- Each cohort row paired with the labs of its admission that were drawn in its first 24 hours.
SELECT stay.subject_id, hadm_id, stay_id, intime, labevent_id, charttime, sofa_component, valuenum, sofa_score
FROM icu_cohort AS stay
JOIN score_labs USING (hadm_id)
WHERE charttime BETWEEN intime AND intime + INTERVAL 24 HOUR
