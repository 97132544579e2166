-- uses: fetched_days
WITH judged AS (
    SELECT *, if(city IN (SELECT city FROM cities), fault, 'unknown_city') AS reason FROM fetched_days
)
SELECT fetch_id, city, obs_date, reason, hours_present, null_temperatures,
       bool_or(reason IS NULL) OVER (PARTITION BY city, obs_date) AS covered
FROM judged
QUALIFY reason IS NOT NULL
