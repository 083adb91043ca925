-- All ordered pairs of different patients who have a critical code in common.
SELECT DISTINCT patient.subject_id, partner.subject_id AS partner_id
FROM critical_codes AS patient
JOIN critical_codes AS partner USING (icd_code)
WHERE patient.subject_id <> partner.subject_id
