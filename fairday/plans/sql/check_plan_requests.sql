-- uses: read_requests
SELECT request_id,
       CASE WHEN coalesce(category, '') NOT IN ('indoor', 'outdoor', 'relax') THEN 'bad_category'
            WHEN radius IS NULL THEN 'bad_radius'
            WHEN NOT has_point AND area_query IS NULL THEN 'no_location'
            WHEN span[1] IS NULL OR span[2] IS NULL THEN 'bad_time'
            WHEN span[2] <= span[1] THEN 'end_not_after_start'
            WHEN span[2] - span[1] < 45 THEN 'too_short' ELSE 'ok' END AS status,
       if(status = 'ok', span[1], NULL) AS start_minute, if(status = 'ok', span[2], NULL) AS end_minute,
       if(status = 'ok', radius, NULL) AS radius_m, if(status = 'ok', if(has_point, 'point', 'area'), NULL) AS located_by
FROM read_requests
