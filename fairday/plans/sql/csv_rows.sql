-- uses: csv_fields
SELECT file_id, line_no, max(field) FILTER (column_name = 'city') AS city, max(day) AS obs_date,
       max(number) FILTER (column_name = 'temperature') AS temperature,
       max(number) FILTER (column_name = 'rain_probability') AS rain_probability,
       max(number) FILTER (column_name = 'wind_speed') AS wind_speed,
       max(number) FILTER (column_name = 'humidity') AS humidity,
       count(fault) = 0 AS is_valid
FROM csv_fields
GROUP BY ALL
