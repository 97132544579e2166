-- uses: weather_indices
WITH scores AS (
    SELECT city, obs_date, f AS felt_temperature, d AS discomfort_index,
           0.35 + 0.04 * r + 0.22 * greatest(w - 4, 0) AS score_indoor,
           3.6 * exp(-pow(t - 22, 2) / 144.5) - 0.048 * r - 0.2 * w - 0.02 * greatest(h - 70, 0) AS score_outdoor,
           0.8 + 0.05 * greatest(h - 72, 0) + 0.15 * greatest(13 - f, 0) + 0.16 * greatest(t - 27, 0)
               + 0.025 * greatest(d - 76, 0) - 0.008 * r AS score_relax,
           exp(score_indoor / 0.6) + exp(score_outdoor / 0.6) + exp(score_relax / 0.6) AS total
    FROM weather_indices
)
SELECT * EXCLUDE (total), exp(score_indoor / 0.6) / total AS proba_indoor,
       exp(score_outdoor / 0.6) / total AS proba_outdoor, exp(score_relax / 0.6) / total AS proba_relax,
       CASE WHEN score_indoor >= greatest(score_outdoor, score_relax) THEN 'indoor'
            WHEN score_outdoor >= score_relax THEN 'outdoor' ELSE 'relax' END AS rule_category
FROM scores
