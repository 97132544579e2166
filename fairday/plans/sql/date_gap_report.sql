WITH steps AS (
    SELECT city, obs_date, lead(obs_date) OVER (PARTITION BY city ORDER BY obs_date) - obs_date - 1 AS gap
    FROM daily_weather
)
SELECT city, count(list_no) > 0 AS listed, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(obs_date) AS stored_days,
       coalesce(last_date - first_date + 1 - stored_days, 0) AS missing_days,
       coalesce(max(gap), 0) AS longest_gap,
       count(*) FILTER (year(obs_date) BETWEEN 2019 AND 2024) AS training_days,
       training_days >= 2083 AS done
FROM steps FULL JOIN cities USING (city)
GROUP BY city
