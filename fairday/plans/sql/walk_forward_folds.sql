-- uses: sample_values
WITH members AS (
    SELECT *, y::INT AS test_year, if(year(obs_date) = y, 'test', 'train') AS side
    FROM sample_values JOIN range(2021, 2025) AS years(y) ON year(obs_date) <= y
    WHERE measure = 'temperature'
)
SELECT test_year, side, count(*) AS samples, count(DISTINCT city) AS city_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) FILTER (if(side = 'train', year(target_date) >= y, year(target_date) > y)) AS crossing_targets
FROM members
GROUP BY test_year, side
QUALIFY count(*) OVER (PARTITION BY test_year) = 2
