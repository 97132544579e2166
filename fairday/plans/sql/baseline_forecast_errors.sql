-- uses: sample_values
WITH dated AS (
    SELECT *, month(obs_date) AS month_no FROM sample_values
), usual AS (
    SELECT city, measure, month_no, avg(target) AS expected FROM dated WHERE dataset = 'training' GROUP BY ALL
)
SELECT city, measure, count(*) AS n, avg(abs(today - target)) AS mae_persistence,
       sqrt(avg(pow(today - target, 2))) AS rmse_persistence, count(expected) AS n_climatology,
       avg(abs(expected - target)) AS mae_climatology, sqrt(avg(pow(expected - target, 2))) AS rmse_climatology
FROM dated LEFT JOIN usual USING (city, measure, month_no)
WHERE dataset = 'holdout'
GROUP BY city, measure
