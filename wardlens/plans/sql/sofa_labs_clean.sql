-- Usable results of the scored items, with their component.
SELECT lab.*, sofa_component
FROM labevents AS lab
JOIN scored_items USING (itemid)
WHERE COLUMNS(['subject_id', 'hadm_id', 'charttime', 'valuenum']) IS NOT NULL
