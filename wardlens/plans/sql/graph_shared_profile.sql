-- The number of patients matched on the graph.
SELECT count(*) AS matched_patients FROM graph_matched_patients
