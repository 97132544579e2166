-- uses: classified_rows, class_counts
SELECT model_version, count(*) AS n, avg(is_right::INT) AS accuracy,
       (SELECT avg(2 * hits / nullif(support + predictions, 0)) FROM class_counts c
        WHERE c.model_version = r.model_version) AS macro_f1,
       avg(-ln(greatest(pow(2, -52), CASE label WHEN 'indoor' THEN proba_indoor
                                                WHEN 'outdoor' THEN proba_outdoor ELSE proba_relax END))) AS log_loss
FROM classified_rows r
GROUP BY model_version
