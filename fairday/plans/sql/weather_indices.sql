SELECT *, if(year(obs_date) < 2025, 'training', 'holdout') AS dataset,
       temperature AS t, rain_probability::DOUBLE AS r, wind_speed AS w, humidity::DOUBLE AS h,
       t - 1.5 * sqrt(w) AS f, 0.81 * t + 0.01 * h * (0.99 * t - 14.3) + 46.3 AS d
FROM daily_weather
