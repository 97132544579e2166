-- uses: log_objects, ingest_prediction_log, daily_values
WITH served AS (
    SELECT line_id, city, target_date AS obs_date, measure, json_extract(entry, '$.weather.' || measure) AS forecast
    FROM ingest_prediction_log JOIN log_objects USING (line_id),
         unnest(['temperature', 'rain_probability', 'wind_speed', 'humidity']) AS m(measure)
    WHERE kind IN ('forecast', 'web_forecast') AND json_type(forecast) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY count(*) OVER (PARTITION BY line_id) = 4
), misses AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start, measure, forecast::DOUBLE - value AS miss
    FROM served JOIN daily_values USING (city, obs_date, measure)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY city, obs_date)
)
SELECT month_start, measure, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM misses
GROUP BY ALL
