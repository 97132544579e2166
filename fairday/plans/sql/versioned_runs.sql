SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
       row_number() OVER (PARTITION BY model_name ORDER BY run_id) AS version_no,
       run_id = max(run_id) OVER (PARTITION BY model_name) AS is_latest
FROM model_runs
