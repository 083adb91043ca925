-- Each critically ill patient with the lowest id that can reach them.
WITH RECURSIVE reach(subject_id, origin) AS (
    SELECT subject_id, subject_id FROM critical_codes
    UNION
    SELECT partner_id, origin FROM reach JOIN profile_pairs USING (subject_id) WHERE origin < partner_id
)
SELECT subject_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY subject_id
