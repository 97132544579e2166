-- uses: stream_latest_features
SELECT city, obs_date, obs_date + 1 AS target_date, * EXCLUDE (city, obs_date, days_seen, ready),
       sin(2 * pi() * dayofyear(obs_date) / 365.25) AS season_sin,
       cos(2 * pi() * dayofyear(obs_date) / 365.25) AS season_cos
FROM stream_latest_features
WHERE ready
