-- Scored labs by item and unit.
SELECT
    itemid, valueuom, label,
    count(*) AS lab_count,
    count(*) FILTER (sofa_score >= 2) AS alert_count,
    count(*) / sum(count(*)) OVER (PARTITION BY itemid) AS item_share,
    min(valuenum) AS min_value,
    max(valuenum) AS max_value
FROM score_labs
LEFT JOIN d_labitems USING (itemid)
GROUP BY itemid, valueuom, label
