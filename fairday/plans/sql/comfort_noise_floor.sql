-- uses: weather_indices, comfort_rule_scores
SELECT dataset, count(*) AS n, avg(comfort_score) AS score_mean, stddev_samp(comfort_score) AS score_std,
       avg((comfort_score >= 80)::INT) AS share_good, avg((comfort_score < 40)::INT) AS share_poor,
       avg(abs(rule_score - comfort_score)) AS mae, sqrt(avg(pow(rule_score - comfort_score, 2))) AS rmse,
       1 - rmse * rmse / nullif(var_pop(comfort_score), 0) AS r2
FROM weather_indices JOIN comfort_rule_scores USING (city, obs_date)
GROUP BY dataset
