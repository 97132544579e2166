-- uses: class_counts
WITH classes AS (
    SELECT model_version, class_name, support, coalesce(hits / nullif(predictions, 0), 0) AS precision_score,
           coalesce(hits / nullif(support, 0), 0) AS recall_score,
           coalesce(2 * hits / nullif(support + predictions, 0), 0) AS f1_score
    FROM class_counts
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro', sum(support)::BIGINT, avg(precision_score), avg(recall_score), avg(f1_score)
FROM classes GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted', sum(support)::BIGINT, weighted_avg(precision_score, support),
       weighted_avg(recall_score, support), weighted_avg(f1_score, support)
FROM classes GROUP BY model_version
