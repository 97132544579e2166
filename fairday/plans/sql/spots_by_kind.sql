-- uses: surrounding_places
-- The spots of each kind in a request's box, nearest first, from the first provider that has any.
SELECT *, row_number() OVER (PARTITION BY request_id, kind, provider ORDER BY distance_m, place_id)::INT AS rank_no
FROM surrounding_places
WHERE in_box AND spot_name IS NOT NULL
QUALIFY provider = min(provider) OVER (PARTITION BY request_id, kind)
