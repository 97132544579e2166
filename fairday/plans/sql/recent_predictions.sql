-- uses: ingest_prediction_log
SELECT line_id, row_number() OVER (ORDER BY line_id DESC)::INT AS recency, logged_at, kind, category, confidence,
       temperature, rain_probability, wind_speed, humidity
FROM ingest_prediction_log
QUALIFY recency <= 100
