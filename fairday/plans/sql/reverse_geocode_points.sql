-- uses: surrounding_places
WITH closest AS (
    SELECT request_id, provider, place_id, distance_m,
           concat(coalesce(nullif(address.province, ''), address.state),
                  coalesce(nullif(address.city, ''), nullif(address.town, ''), nullif(address.village, ''),
                           address.county)) AS joined,
           if(provider = 'secondary' AND joined <> '', joined, display_name) AS answer
    FROM surrounding_places WHERE kind = 'area' AND distance_m <= 10000
    QUALIFY row_number() OVER (PARTITION BY request_id, provider ORDER BY distance_m, place_id) = 1
)
SELECT request_id, coalesce(answer, 'near current location') AS area_name, provider, place_id, distance_m
FROM plan_requests LEFT JOIN (SELECT * FROM closest WHERE answer <> '') USING (request_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY provider) = 1
