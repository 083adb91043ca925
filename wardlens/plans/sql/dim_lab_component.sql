-- The lab item dimension, without its audit times.
SELECT sha256(itemid || '|' || sofa_component) AS lab_component_sk, itemid, sofa_component, max(valueuom) AS valueuom
FROM sofa_labs_clean
GROUP BY ALL
