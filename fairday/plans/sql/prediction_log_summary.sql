-- uses: ingest_prediction_log
SELECT count(*) AS entries, (SELECT count(*) FROM prediction_log) - count(*) AS skipped_lines,
       min(logged_at) AS first_at, max(logged_at) AS last_at, avg(temperature) AS avg_temperature,
       avg(rain_probability) AS avg_rain_probability, avg(wind_speed) AS avg_wind_speed,
       avg(humidity) AS avg_humidity, avg(confidence) AS avg_confidence
FROM ingest_prediction_log
