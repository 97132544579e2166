-- uses: request_points
-- Every place in the latitude band of a located request; `in_box` and `in_wish_box` apply its radius.
SELECT request_id, category, has_point, places.*,
       coalesce(nullif(name, ''), nullif(split_part(display_name, ',', 1), '')) AS spot_name,
       floor(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)))))::BIGINT
           AS distance_m,
       111000 * greatest(cos(radians(lat)), 0.1) AS east,
       abs(latitude - lat) <= radius / 111000 AND abs(longitude - lon) <= radius / east AS in_box,
       in_box OR (abs(latitude - lat) <= 5000 / 111000 AND abs(longitude - lon) <= 5000 / east) AS in_wish_box
FROM request_points JOIN places ON latitude BETWEEN lat - 0.2 AND lat + 0.2
WHERE provider IN ('primary', 'secondary')
