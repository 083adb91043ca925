-- Each critically ill patient's shortest distance from a listed case, and the lowest case at that distance.
WITH RECURSIVE reached(subject_id, hops, source_id) USING KEY (subject_id) AS (
    SELECT DISTINCT subject_id, 0, subject_id
    FROM critical_codes
    JOIN patient_lists USING (subject_id)
    WHERE list_name = 'case_review'
    UNION ALL
    SELECT partner_id, min(hops) + 1, min(source_id)
    FROM reached
    JOIN profile_pairs USING (subject_id)
    WHERE partner_id NOT IN (SELECT subject_id FROM recurring.reached)
    GROUP BY partner_id
)
SELECT DISTINCT subject_id, hops, source_id FROM critical_codes LEFT JOIN reached USING (subject_id)
