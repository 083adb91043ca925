-- The first outcome that applies to each raw lab row.
SELECT
    CASE
        WHEN sofa_component IS NULL THEN 'other_item'
        WHEN subject_id IS NULL THEN 'no_subject'
        WHEN hadm_id IS NULL THEN 'no_admission'
        WHEN charttime IS NULL THEN 'no_charttime'
        WHEN valuenum IS NULL THEN 'no_value'
        WHEN labevent_id IS NULL THEN 'no_lab_id'
        WHEN in_icu THEN 'scored_icu'
        ELSE 'scored_outside_icu'
    END AS outcome,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS share
FROM labevents
LEFT JOIN scored_items USING (itemid)
LEFT JOIN (SELECT DISTINCT subject_id, hadm_id, true AS in_icu FROM icustays_clean) USING (subject_id, hadm_id)
GROUP BY outcome
