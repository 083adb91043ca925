-- First-day scores summed once per infection line, where they reach 2.
SELECT lab.subject_id, stay_id, sum(sofa_score)::BIGINT AS total_24hr_sofa
FROM labs_in_window AS lab
JOIN infection_diagnoses USING (hadm_id)
GROUP BY ALL
HAVING total_24hr_sofa >= 2
