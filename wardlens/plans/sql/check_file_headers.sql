-- Each staged file's header compared with its table's columns.
WITH headers AS (
    SELECT *, list_transform(
        string_split(translate(header, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ"', 'abcdefghijklmnopqrstuvwxyz'), ','),
        lambda piece: trim(piece, ' ')
    ) AS found
    FROM staged_files
)
SELECT
    file_name,
    tbl,
    CASE
        WHEN tbl IS NULL THEN 'ignored'
        WHEN found = names THEN 'ok'
        WHEN list_sort(found) = list_sort(names) THEN 'reordered'
        ELSE 'different'
    END AS status,
    count(*) FILTER (line_no > header_no AND line_text <> '') AS record_count
FROM stage_lines
JOIN headers USING (file_name)
LEFT JOIN table_layouts USING (tbl)
GROUP BY ALL
