-- uses: score_errors
SELECT model_version, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       1 - avg(miss * miss) / nullif(var_pop(comfort_score), 0) AS r2,
       avg((round(abs(miss), 6) <= 5)::INT) AS within_5, avg((round(abs(miss), 6) <= 10)::INT) AS within_10,
       max(abs(miss)) AS max_error
FROM score_errors
GROUP BY model_version
