-- uses: csv_rows, validate_dataset_files
SELECT * EXCLUDE (line_no, is_valid)
FROM csv_rows
WHERE file_id NOT IN (SELECT file_id FROM validate_dataset_files WHERE severity = 'error')
