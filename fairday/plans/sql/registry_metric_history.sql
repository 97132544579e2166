-- uses: versioned_runs
WITH outer_members AS (
    SELECT run_id, m.key AS metric, m.value, m.type
    FROM versioned_runs, json_each(try_cast(metrics AS JSON)) m
    WHERE json_type(try_cast(metrics AS JSON)) = 'OBJECT'
), members AS (
    SELECT * FROM outer_members
    UNION ALL
    SELECT run_id, metric || '.' || m.key, m.value, m.type FROM outer_members o, json_each(o.value) m WHERE o.type = 'OBJECT'
)
SELECT run_id, metric, model_name, version_no, value::DOUBLE AS metric_value,
       lag(metric_value) OVER history AS previous_value,
       dataset.sha256 <> lag(dataset.sha256) OVER history AS data_changed
FROM members JOIN versioned_runs USING (run_id)
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
WINDOW history AS (PARTITION BY model_name, metric ORDER BY run_id)
