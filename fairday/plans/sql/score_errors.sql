SELECT row_id, model_version, comfort_score, predicted_score - comfort_score AS miss
FROM evaluation_rows
WHERE miss IS NOT NULL
