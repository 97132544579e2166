-- uses: classified_rows, class_counts
WITH commonest AS (
    SELECT model_version, first(class_name ORDER BY support DESC, class_name) AS class_name FROM class_counts GROUP BY ALL
), answers AS (
    SELECT model_version, label, is_right, unnest(['rival', 'baseline']) AS opponent,
           unnest([rival_category, class_name]) AS answer
    FROM classified_rows JOIN commonest USING (model_version)
), counts AS (
    SELECT model_version, opponent, count(answer) AS n, count(*) FILTER (is_right AND answer <> label) AS only_model,
           count(*) FILTER (NOT is_right AND answer = label) AS only_opponent
    FROM answers GROUP BY ALL
), tails AS (
    SELECT *, only_model + only_opponent AS trials FROM counts
), tested AS (
    SELECT *, least(1, 2 * list_sum([
               exp(lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1) - trials * ln(2))
               FOR k IN range(least(only_model, only_opponent) + 1)])) AS p
    FROM tails
)
SELECT * EXCLUDE (trials, p), if(p < 1e-300, 0, p) AS p_value, p < 0.05 AS significant FROM tested
