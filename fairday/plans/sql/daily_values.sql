-- One row per stored day and measure.
SELECT city, obs_date, if(year(obs_date) < 2025, 'training', 'holdout') AS dataset, measure, value::DOUBLE AS value
FROM (UNPIVOT daily_weather ON temperature, rain_probability, wind_speed, humidity INTO NAME measure VALUE value)
