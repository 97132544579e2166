-- uses: fetched_days
SELECT city, obs_date, fetch_id, temperature, rain_probability, wind_speed, humidity::INT AS humidity
FROM fetched_days
WHERE fault IS NULL
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY city, obs_date)
