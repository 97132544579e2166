-- Plan requests with their defaults applied and their text read.
SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS has_point,
       nullif(regexp_replace(area, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS area_query,
       CASE WHEN coalesce(radius_km, 3) BETWEEN 1 AND 20
            THEN floor(coalesce(radius_km, 3)::DECIMAL(30, 12) * 1000)::INT END AS radius,
       [CASE WHEN regexp_full_match(t, '\d\d?:\d\d') THEN t[:-4]::INT * 60 + t[-2:]::INT END
        FOR t IN [coalesce(start_time, '10:00'), coalesce(end_time, '17:00')]] AS span
FROM plan_requests
