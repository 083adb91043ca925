-- Every usable lab row, loaded or from the feed, with its score. Loaded rows have no feed_id.
SELECT
    lab.*,
    sofa_component,
    len(list_filter(limits, lambda edge: if(high_is_bad, valuenum >= edge, valuenum < edge)))::INT AS sofa_score
FROM (SELECT * FROM labevents UNION ALL BY NAME SELECT * FROM lab_feed) AS lab
JOIN scored_items USING (itemid)
WHERE COLUMNS(['subject_id', 'hadm_id', 'charttime', 'valuenum']) IS NOT NULL
