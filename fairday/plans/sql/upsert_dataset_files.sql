-- uses: csv_rows
SELECT city, obs_date, temperature, rain_probability, wind_speed, humidity, file_id, line_no
FROM (SELECT * FROM csv_rows WHERE is_valid UNION ALL BY NAME SELECT * FROM daily_weather)
QUALIFY row_number() OVER (PARTITION BY city, obs_date ORDER BY file_id DESC NULLS LAST, line_no DESC) = 1
