-- uses: daily_values
WITH scoped AS (
    SELECT 'city' AS scope, city, measure, value FROM daily_values WHERE dataset = 'training'
    UNION ALL SELECT 'all', '*', measure, value FROM daily_values WHERE dataset = 'training'
)
SELECT scope, city, measure, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM scoped
GROUP BY ALL
