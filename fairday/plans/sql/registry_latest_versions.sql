-- uses: registry_record_runs
SELECT model_name, version, run_id, artifact, created_at FROM registry_record_runs WHERE is_latest
