-- uses: spots_by_kind
SELECT request_id, rank_no, place_id, spot_name, provider AS spot_source, distance_m
FROM spots_by_kind
WHERE has_point AND rank_no <= 5
  AND kind = CASE category WHEN 'outdoor' THEN 'park' WHEN 'indoor' THEN 'aquarium' WHEN 'relax' THEN 'cafe' END
