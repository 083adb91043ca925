-- The number of patients who have a partner of lower id.
SELECT count(DISTINCT subject_id) AS matched_patients FROM profile_pairs WHERE partner_id < subject_id
