-- uses: ingest_prediction_log
SELECT logged_at::DATE AS log_date, kind, count(*) AS entries, count(*) FILTER (category = 'indoor') AS indoor,
       count(*) FILTER (category = 'outdoor') AS outdoor, count(*) FILTER (category = 'relax') AS relax,
       avg(confidence) AS avg_confidence
FROM ingest_prediction_log
WHERE logged_at IS NOT NULL
GROUP BY ALL
