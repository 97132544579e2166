-- uses: daily_values
WITH series AS (
    SELECT city, measure, count(*) AS days_seen, max(obs_date) AS obs_date, days_seen >= 3 AS ready,
           CASE WHEN ready THEN list(value ORDER BY obs_date DESC) END AS v
    FROM daily_values GROUP BY city, measure
)
SELECT * FROM (
    PIVOT series ON measure IN ('temperature', 'rain_probability', 'wind_speed', 'humidity')
    USING max(v[1]) AS today, max(v[2]) AS lag1, max(v[3]) AS lag2, max(list_avg(v[1:3])) AS mean3,
          max(v[1] - v[2]) AS diff
)
