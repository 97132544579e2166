-- uses: plan_wish_slots, request_points, surrounding_places
WITH wanted AS (
    SELECT request_id, wish_no, wish FROM plan_wish_slots SEMI JOIN request_points USING (request_id) WHERE placed
), matches AS (
    SELECT request_id, wish_no, spot_name, provider, place_id, distance_m
    FROM wanted JOIN surrounding_places USING (request_id)
    WHERE in_wish_box AND kind <> 'area' AND spot_name IS NOT NULL AND (kind = wish OR contains(spot_name, wish))
    QUALIFY row_number() OVER (PARTITION BY request_id, wish_no ORDER BY provider, distance_m, place_id) = 1
)
SELECT request_id, wish_no, wish, coalesce(spot_name, 'nearby ' || wish) AS spot_name,
       coalesce(provider, 'link') AS spot_source, place_id, distance_m
FROM wanted LEFT JOIN matches USING (request_id, wish_no)
