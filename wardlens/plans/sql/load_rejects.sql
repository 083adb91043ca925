-- The staged records that cannot be loaded.
SELECT tbl, file_name, line_text, reason FROM staged_records WHERE reason IS NOT NULL
