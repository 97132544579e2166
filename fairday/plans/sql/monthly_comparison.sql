-- uses: live_calls, daily_values
WITH logged AS (
    SELECT date_trunc('month', logged_at)::DATE AS part, measure, false AS is_reference, value
    FROM (UNPIVOT live_calls ON temperature, rain_probability, wind_speed, humidity INTO NAME measure VALUE value)
    WHERE has_weather AND logged_at IS NOT NULL
)
SELECT * FROM logged
UNION ALL
SELECT part, measure, true, value FROM daily_values, (SELECT DISTINCT part FROM logged) WHERE dataset = 'training'
