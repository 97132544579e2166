-- uses: weather_indices, activity_probabilities
WITH chances AS (
    SELECT dataset, label, greatest(proba_indoor, proba_outdoor, proba_relax) AS best,
           unnest(['indoor', 'outdoor', 'relax']) AS category,
           unnest([proba_indoor, proba_outdoor, proba_relax]) AS chance
    FROM weather_indices JOIN activity_probabilities USING (city, obs_date)
)
SELECT dataset, category, count(*) FILTER (label = category) AS n, n / count(*) AS share,
       avg(chance) AS expected_share, avg(best) AS bayes_accuracy
FROM chances
GROUP BY dataset, category
