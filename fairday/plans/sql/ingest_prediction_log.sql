-- uses: log_objects
WITH members AS (
    SELECT line_id, entry,
           if(len(json_keys(entry, '$.input')) > 0, entry -> 'input', entry -> 'weather') AS weather,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(entry, ['at', 'kind', 'city', 'target_date', 'category'])] AS texts,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(v AS DOUBLE), NULL)
            FOR v IN [weather -> 'temperature', weather -> 'rain_probability', weather -> 'wind_speed',
                      weather -> 'humidity', entry -> 'confidence']] AS numbers,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT'), try_cast(v AS BIGINT), NULL)
            FOR v IN json_extract(entry, ['count', 'days'])] AS integers
    FROM log_objects
)
SELECT line_id,
       CASE WHEN regexp_full_match(texts[1], '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(texts[1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS logged_at,
       coalesce(texts[2], 'unknown') AS kind, texts[3] AS city,
       CASE WHEN regexp_full_match(texts[4], '\d{4}-\d\d-\d\d') THEN try_cast(texts[4] AS DATE) END AS target_date,
       numbers[1] AS temperature, numbers[2] AS rain_probability, numbers[3] AS wind_speed, numbers[4] AS humidity,
       nullif(texts[5], '') AS category, numbers[5] AS confidence, integers[1] AS batch_size, integers[2] AS days_ahead
FROM members
