-- uses: registry_record_runs, registry_metric_history
SELECT model_name, metric, metric_value, version, run_id, created_at, data_sha256
FROM registry_record_runs JOIN registry_metric_history USING (run_id, model_name)
WHERE is_latest AND (model_name, metric) IN (
    ('category-classifier', 'test_accuracy'), ('category-classifier', 'holdout_accuracy'),
    ('next-day-forecast', 'walk_forward_temperature_mae'),
    ('comfort-regressor', 'test_mae'), ('comfort-regressor', 'noise_floor_mae'),
    ('weather-type-clustering', 'n_clusters'), ('weather-type-clustering', 'silhouette'))
