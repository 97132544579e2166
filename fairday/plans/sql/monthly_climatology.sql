-- uses: next_day_features
SELECT city, month(obs_date)::INT AS month_no, count(*) AS samples, avg(temperature_next) AS temperature,
       avg(rain_probability_next) AS rain_probability, avg(wind_speed_next) AS wind_speed,
       avg(humidity_next) AS humidity
FROM next_day_features
WHERE dataset = 'training'
GROUP BY ALL
