SELECT model_version, measure, count(*) AS n, count(*) FILTER (q10 > q90) AS crossed,
       avg((actual BETWEEN least(q10, q90) AND greatest(q10, q90))::INT) AS coverage,
       avg(abs(q90 - q10)) AS mean_width,
       avg(greatest(0.1 * (actual - q10), 0.9 * (q10 - actual))) AS pinball_10,
       avg(0.5 * abs(actual - q50)) AS pinball_50,
       avg(greatest(0.9 * (actual - q90), 0.1 * (q90 - actual))) AS pinball_90
FROM (SELECT model_version, unnest(forecasts, recursive := true) FROM evaluation_rows)
WHERE measure IS NOT NULL AND actual + q10 + q50 + q90 IS NOT NULL
GROUP BY model_version, measure
