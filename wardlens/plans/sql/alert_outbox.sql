-- The message and chat payload of every alert.
SELECT
    labevent_id,
    format(
        'Sepsis Alert: LABEVENT_ID={} | SUBJECT_ID={} | SOFA_SCORE={} | COMPONENT={}'
            || ' | ADMISSION_TYPE={} | ADMISSION_LOCATION={}',
        labevent_id, subject_id, sofa_score, component,
        coalesce(admission_type, 'None'), coalesce(admission_location, 'None')
    ) AS message,
    json_object('text', message)::VARCHAR AS payload
FROM alert_rows
