WITH expected AS (
    SELECT city, unnest(generate_series(DATE '2019-01-01', DATE '2025-09-23', INTERVAL 1 DAY))::DATE AS obs_date
    FROM cities
), missing AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY city ORDER BY obs_date)::INT AS run
    FROM expected ANTI JOIN daily_weather USING (city, obs_date)
)
SELECT city, min(obs_date) AS gap_start, max(obs_date) AS gap_end, count(*)::INT AS gap_days,
       CASE WHEN gap_start = DATE '2019-01-01' AND gap_end = DATE '2025-09-23' THEN 'all'
            WHEN gap_start = DATE '2019-01-01' THEN 'leading'
            WHEN gap_end = DATE '2025-09-23' THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM missing
GROUP BY city, run
