-- uses: sample_values
SELECT * EXCLUDE (first_date, target_date),
       sin(2 * pi() * dayofyear(obs_date) / 365.25) AS season_sin,
       cos(2 * pi() * dayofyear(obs_date) / 365.25) AS season_cos,
       target_date, target_date - first_date > 3 AS bridges_gap
FROM (
    PIVOT sample_values ON measure IN ('temperature', 'rain_probability', 'wind_speed', 'humidity')
    USING max(today) AS today, max(lag1) AS lag1, max(lag2) AS lag2, max(mean3) AS mean3, max(diff) AS diff,
          max(target) AS "next"
)
