-- uses: ingest_prediction_log
SELECT line_id, logged_at, temperature, rain_probability, wind_speed, humidity,
       temperature + rain_probability + wind_speed + humidity IS NOT NULL AS has_weather,
       row_number() OVER (ORDER BY line_id DESC) <= 5000 AS is_recent
FROM ingest_prediction_log
WHERE kind IN ('predict', 'predict_batch', 'forecast', 'web_predict', 'web_forecast')
