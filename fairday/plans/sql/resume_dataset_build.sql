-- uses: build_daily_datasets
WITH stored AS (
    SELECT * EXCLUDE (label, comfort_score) FROM daily_weather WHERE year(obs_date) BETWEEN 2019 AND 2024
), fetched AS (
    SELECT * EXCLUDE (dataset) FROM build_daily_datasets
    WHERE dataset = 'training' AND city NOT IN (SELECT city FROM stored GROUP BY city HAVING count(*) >= 2083)
)
SELECT *, 'stored' AS origin FROM stored ANTI JOIN fetched USING (city, obs_date)
UNION ALL SELECT *, 'replaced' FROM fetched SEMI JOIN stored USING (city, obs_date)
UNION ALL SELECT *, 'added' FROM fetched ANTI JOIN stored USING (city, obs_date)
