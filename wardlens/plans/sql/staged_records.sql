-- Each staged record of a table, split into fields, with the reason why it is rejected if it is.
WITH split AS (
    SELECT tbl, file_name, line_text, kinds, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda piece: nullif(if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '')
    ) AS fields
    FROM stage_lines
    JOIN staged_files USING (file_name)
    JOIN table_layouts USING (tbl)
    WHERE line_no > header_no AND line_text <> ''
)
SELECT
    * EXCLUDE (kinds),
    CASE
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN list_bool_or(list_transform(fields, lambda field, place: field IS NOT NULL AND NOT CASE kinds[place]
            WHEN 'bigint' THEN field SIMILAR TO '[+-]?\d+' AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'double' THEN field SIMILAR TO '[-+.eE\d]+' AND try_cast(field AS DOUBLE) IS NOT NULL
            WHEN 'date' THEN try_strptime(field, '%Y-%m-%d') IS NOT NULL
            WHEN 'timestamp' THEN try_strptime(regexp_replace(field, '\.\d+$', ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL
        END)) THEN 'bad_type'
        WHEN list_bool_or(list_transform(fields, lambda field, place: length(field) > try_cast(kinds[place] AS INT)))
            THEN 'too_long'
    END AS reason
FROM split
