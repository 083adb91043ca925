-- The number of nodes of each label and of edges of each type.
SELECT 'Patient' AS label, 'node' AS element_kind, count(DISTINCT subject_id) AS element_count FROM icu_cohort
UNION ALL SELECT 'ICUStay', 'node', count(DISTINCT stay_id) FROM icu_cohort
UNION ALL SELECT 'InfectionDiagnosis', 'node', count(*) FROM graph_infections
UNION ALL SELECT 'LabEvent', 'node', count(*) FROM graph_labs
UNION ALL SELECT 'ADMITTED_TO', 'edge', count(*) FROM graph_patients_stays
UNION ALL SELECT 'HAS_INFECTION', 'edge', count(*) FROM graph_infections
UNION ALL SELECT 'HAS_LAB_EVENT', 'edge', count(*) FROM graph_labs
