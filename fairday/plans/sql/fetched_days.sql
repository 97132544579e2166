-- Every fetched day with its measures, in whole-number arithmetic, and its first fault.
WITH hours AS (
    SELECT DISTINCT *, hour(obs_time) BETWEEN 9 AND 18 AS daytime FROM hourly_weather
), counts AS (
    SELECT fetch_id, city, obs_time::DATE AS obs_date,
           count(*) FILTER (daytime)::INT AS hours_present,
           count(*) FILTER (daytime AND temperature IS NULL)::INT AS null_temperatures,
           10 * count(*) FILTER (daytime AND precipitation >= 0.1)::INT AS rain_probability
    FROM hours GROUP BY ALL
), sums AS (
    SELECT fetch_id, city, obs_time::DATE AS obs_date, reading,
           sum(round(value * 10)::BIGINT) AS total,
           count(*) * if(reading = 'humidity', 10, 1) AS divisor
    FROM (UNPIVOT hours ON temperature, wind_speed, humidity INTO NAME reading VALUE value)
    WHERE daytime GROUP BY fetch_id, city, obs_date, reading
), half_even AS (
    SELECT *, abs(total) // divisor AS whole, 2 * (abs(total) % divisor) AS twice_rest,
           sign(total) * (whole + (twice_rest > divisor OR (twice_rest = divisor AND whole % 2 = 1))::INT) AS mean
    FROM sums
), means AS (
    SELECT fetch_id, city, obs_date,
           max(mean) FILTER (reading = 'temperature') / 10 AS temperature,
           max(mean) FILTER (reading = 'wind_speed') / 10 AS wind_speed,
           max(mean) FILTER (reading = 'humidity') AS humidity
    FROM half_even GROUP BY ALL
)
SELECT *,
       CASE WHEN hours_present <> 10 THEN 'wrong_hour_count'
            WHEN null_temperatures > 0 THEN 'missing_temperature'
            WHEN wind_speed IS NULL OR humidity IS NULL THEN 'missing_measure'
            WHEN temperature NOT BETWEEN -40 AND 50 OR wind_speed NOT BETWEEN 0 AND 60
                 OR humidity NOT BETWEEN 0 AND 100 THEN 'out_of_range' END AS fault
FROM counts LEFT JOIN means USING (fetch_id, city, obs_date)
