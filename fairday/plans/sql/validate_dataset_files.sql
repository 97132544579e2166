-- uses: csv_fields, csv_rows
WITH histories AS (
    SELECT file_id, count(*) - count(DISTINCT obs_date) AS repeats,
           count(DISTINCT obs_date) < max(obs_date) - min(obs_date) + 1 AS has_gap
    FROM csv_rows WHERE city IS NOT NULL AND obs_date IS NOT NULL GROUP BY file_id, city
), findings(file_id, finding, column_name, n) AS (
    SELECT file_id, fault, column_name, if(fault = 'missing_column', 1, count(*))
    FROM csv_fields WHERE fault IS NOT NULL GROUP BY file_id, fault, column_name
    UNION ALL SELECT file_id, 'duplicate_key', '*', sum(repeats) FROM histories GROUP BY file_id
    UNION ALL SELECT file_id, 'date_gap', '*', count(*) FROM histories WHERE has_gap GROUP BY file_id
    UNION ALL SELECT DISTINCT file_id, 'empty_file', '*', 1 FROM dataset_lines ANTI JOIN csv_rows USING (file_id)
)
SELECT file_id, finding, column_name, if(finding = 'date_gap', 'warning', 'error') AS severity, n::BIGINT AS n
FROM findings
WHERE n > 0
