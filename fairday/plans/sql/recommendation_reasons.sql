-- uses: ingest_prediction_log
SELECT line_id, category,
       CASE category
           WHEN 'outdoor' THEN 'dry_and_mild'
           WHEN 'indoor' THEN CASE WHEN rain_probability >= 50 THEN 'rain_likely'
                                   WHEN wind_speed >= 10 THEN 'strong_wind' ELSE 'unpleasant_outside' END
           ELSE CASE WHEN humidity >= 80 THEN 'humid' WHEN temperature < 10 THEN 'cold' ELSE 'take_it_easy' END
       END AS reason
FROM ingest_prediction_log
WHERE category IN ('indoor', 'outdoor', 'relax') AND temperature + rain_probability + wind_speed + humidity IS NOT NULL
