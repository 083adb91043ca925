-- The 50 alerts with the highest lab ids.
SELECT *
FROM alert_rows
ORDER BY
    labevent_id DESC, sofa_score DESC, subject_id, component, admission_type NULLS LAST, admission_location NULLS LAST
LIMIT 50
