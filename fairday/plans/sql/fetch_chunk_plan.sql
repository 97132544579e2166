WITH chunks AS (
    SELECT if(y < 2025, 'training', 'holdout') AS dataset, make_date(y, 1, 1) AS chunk_start,
           least(make_date(y, 12, 31), DATE '2025-09-23') AS chunk_end
    FROM range(2019, 2026) AS years(y)
), counted AS (
    SELECT city, dataset, chunk_start, chunk_end, latitude, longitude,
           (SELECT count(*) FROM daily_weather d
            WHERE d.city = cities.city AND obs_date BETWEEN chunk_start AND chunk_end) AS stored_days
    FROM cities, chunks
)
SELECT * FROM counted
WINDOW period AS (PARTITION BY city, dataset)
QUALIFY sum(stored_days) OVER period < 0.95 * sum(chunk_end - chunk_start + 1) OVER period
