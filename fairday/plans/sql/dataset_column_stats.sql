-- uses: csv_fields
SELECT file_id, column_name AS measure, count(*) AS n, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, stddev_samp(number) AS std_value
FROM csv_fields
WHERE number IS NOT NULL
GROUP BY ALL
