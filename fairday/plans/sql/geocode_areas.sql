-- uses: read_requests
WITH areas AS (
    SELECT *, [regexp_replace(p, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
               FOR p IN string_split(display_name, ',')] AS parts
    FROM places WHERE kind = 'area' AND provider IN ('primary', 'secondary')
)
SELECT request_id, area_query, place_id, provider, a.latitude, a.longitude,
       coalesce(nullif(if(provider = 'primary', display_name, parts[2] || parts[1]), ''), name) AS area_name
FROM read_requests LEFT JOIN areas a ON name = area_query
WHERE NOT has_point AND area_query IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY provider, place_id) = 1
