-- Each exposed stay with the lowest stay id that a chain of overlaps leads to.
WITH RECURSIVE exposures AS (
    SELECT * FROM icustays_clean JOIN infection_diagnoses USING (subject_id, hadm_id)
), links AS (
    SELECT DISTINCT one.stay_id, other.stay_id AS other_id
    FROM exposures AS one
    JOIN exposures AS other USING (first_careunit, icd_code, icd_version)
    WHERE one.intime <= one.outtime AND other.intime <= other.outtime
        AND one.intime <= other.outtime AND other.intime <= one.outtime
), reach(stay_id, origin) AS (
    SELECT stay_id, stay_id FROM exposures
    UNION
    SELECT other_id, origin FROM reach JOIN links USING (stay_id) WHERE origin < other_id
)
SELECT stay_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY stay_id
