-- uses: versioned_runs
SELECT run_id, model_name, 'v' || version_no AS version, is_latest, artifact, created_at, git_sha,
       dataset.sha256 AS data_sha256, dataset.row_count AS data_rows, metrics
FROM versioned_runs
