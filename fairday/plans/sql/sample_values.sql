-- uses: daily_values
-- One row per measure and day that has two earlier rows and a next one in its city and dataset.
SELECT city, obs_date, dataset, measure, value AS today,
       lag(value, 1) OVER series AS lag1, lag(value, 2) OVER series AS lag2,
       avg(value) OVER (series ROWS 2 PRECEDING) AS mean3, today - lag1 AS diff,
       lead(value) OVER series AS target,
       lag(obs_date, 2) OVER series AS first_date, lead(obs_date) OVER series AS target_date
FROM daily_values
WINDOW series AS (PARTITION BY city, dataset, measure ORDER BY obs_date)
QUALIFY lag2 IS NOT NULL AND target IS NOT NULL
