-- Ids that occur in several raw rows, with the number of different rows among them.
WITH ids(table_name, key_value, row_count, version_count) AS (
    SELECT 'patients', subject_id, count(*), count(DISTINCT whole) FROM patients AS whole GROUP BY subject_id
    UNION ALL SELECT 'admissions', hadm_id, count(*), count(DISTINCT whole) FROM admissions AS whole GROUP BY hadm_id
    UNION ALL SELECT 'icustays', stay_id, count(*), count(DISTINCT whole) FROM icustays AS whole GROUP BY stay_id
    UNION ALL
    SELECT 'labevents', labevent_id, count(*), count(DISTINCT whole) FROM labevents AS whole GROUP BY labevent_id
)
SELECT * FROM ids WHERE key_value IS NOT NULL AND row_count > 1
