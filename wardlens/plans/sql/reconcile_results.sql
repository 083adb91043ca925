-- How far the two answers to the 24-hour question agree.
SELECT *, table_rows = graph_rows AS counts_match
FROM (
    SELECT
        (SELECT count(*) FROM sepsis_24h) AS table_rows,
        (SELECT count(*) FROM graph_sepsis_24h) AS graph_rows,
        (SELECT count(*) FROM sepsis_24h ANTI JOIN graph_sepsis_24h USING (subject_id, stay_id)) AS only_table,
        (SELECT count(*) FROM graph_sepsis_24h ANTI JOIN sepsis_24h USING (subject_id, stay_id)) AS only_graph,
        count(*) AS different_totals
    FROM sepsis_24h AS tables
    JOIN graph_sepsis_24h AS graph USING (subject_id, stay_id)
    WHERE tables.total_24hr_sofa <> graph.total_24hr_sofa
)
