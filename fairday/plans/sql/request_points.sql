-- uses: read_requests, geocode_areas
SELECT request_id, category, radius, has_point, if(has_point, r.latitude, g.latitude) AS lat,
       if(has_point, r.longitude, g.longitude) AS lon
FROM read_requests r LEFT JOIN geocode_areas g USING (request_id)
WHERE lat IS NOT NULL
