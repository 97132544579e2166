-- uses: weather_indices
SELECT city, obs_date,
       1.8 * greatest(22 - f, 0) + 2.4 * greatest(t - 26, 0) + 0.45 * r + 1.6 * greatest(w - 3, 0)
           + 1.2 * greatest(d - 75, 0) AS penalty,
       least(greatest(100 - penalty, 0), 100) AS rule_score
FROM weather_indices
