-- uses: ingest_prediction_log
SELECT city, list_no IS NOT NULL AS known, latitude, longitude, count(*) AS calls, max(line_id) AS last_line_id
FROM ingest_prediction_log LEFT JOIN cities USING (city)
WHERE kind IN ('forecast', 'web_forecast', 'week', 'web_week') AND city IS NOT NULL
GROUP BY ALL
