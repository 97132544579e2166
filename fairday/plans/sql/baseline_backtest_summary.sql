-- uses: sample_values
WITH dated AS (
    SELECT *, month(obs_date) AS month_no, year(obs_date) AS own_year FROM sample_values
), usual AS (
    SELECT y AS own_year, city, measure, month_no, avg(target) AS expected
    FROM dated JOIN range(2021, 2025) AS years(y) ON dated.own_year < y GROUP BY y, city, measure, month_no
), fold_errors AS (
    SELECT own_year, measure, avg(abs(today - target)) AS p, avg(abs(expected - target)) AS c
    FROM dated LEFT JOIN usual USING (own_year, city, measure, month_no)
    WHERE own_year IN (SELECT own_year FROM usual) GROUP BY ALL
)
SELECT measure, count(*)::INT AS folds,
       avg(p) AS persistence_mean, stddev_pop(p) AS persistence_std, max(p) AS persistence_worst,
       avg(c) AS climatology_mean, stddev_pop(c) AS climatology_std, max(c) AS climatology_worst,
       1 - avg(c) / nullif(avg(p), 0) AS improvement
FROM fold_errors
GROUP BY measure
