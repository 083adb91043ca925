-- Cleaned labs that have an id, scored by the number of limits that they cross.
SELECT
    labevent_id, subject_id, hadm_id, itemid, sofa_component, charttime, valuenum, valueuom, flag,
    len(list_filter(limits, lambda edge: if(high_is_bad, valuenum >= edge, valuenum < edge)))::INT AS sofa_score
FROM sofa_labs_clean
JOIN scored_items USING (itemid, sofa_component)
WHERE labevent_id IS NOT NULL
