-- uses: live_calls, holdout_comparison
WITH live AS (
    SELECT * FROM live_calls WHERE is_recent AND has_weather
)
SELECT * FROM holdout_comparison WHERE is_reference OR (SELECT count(*) FROM live) < 30
UNION ALL
SELECT 'all', measure, false, value
FROM (UNPIVOT live ON temperature, rain_probability, wind_speed, humidity INTO NAME measure VALUE value)
WHERE (SELECT count(*) FROM live) >= 30
