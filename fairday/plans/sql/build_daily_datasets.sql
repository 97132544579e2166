-- uses: stream_daily_rollup
SELECT city, obs_date, if(year(obs_date) < 2025, 'training', 'holdout') AS dataset,
       temperature, rain_probability, wind_speed, humidity
FROM stream_daily_rollup SEMI JOIN cities USING (city)
WHERE obs_date BETWEEN DATE '2019-01-01' AND DATE '2025-09-23'
