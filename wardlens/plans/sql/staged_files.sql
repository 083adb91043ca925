-- Each staged file with its table, if it has one, and its header.
SELECT
    file_name,
    if(
        contains(file_name, 'labevents_part_'),
        'LABEVENTS',
        nullif(upper(regexp_extract(
            file_name, '^(patients|admissions|diagnoses_icd|d_icd_diagnoses|d_labitems|icustays|d_items)_', 1
        )), '')
    ) AS tbl,
    min(line_no) AS header_no,
    arg_min(line_text, line_no) AS header
FROM stage_lines
GROUP BY file_name
