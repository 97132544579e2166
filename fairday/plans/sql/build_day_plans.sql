-- uses: plan_schedules, request_points, wish_spot_search, plan_spot_candidates, slot_keywords
WITH RECURSIVE choices AS MATERIALIZED (
    SELECT request_id, wish_no AS slot_no, 0 AS preference, true AS may_repeat, spot_name, spot_source, place_id, distance_m
    FROM wish_spot_search
    UNION ALL
    SELECT request_id, slot_no, candidate_no, false, spot_name, spot_source, place_id, distance_m
    FROM plan_schedules JOIN plan_spot_candidates USING (request_id, slot_kind)
    UNION ALL
    SELECT request_id, slot_no, 1000, true, 'nearby ' || keyword, 'link', NULL, NULL
    FROM plan_schedules JOIN slot_keywords USING (slot_kind) WHERE keyword_no = 1
), stops(request_id, slot_no, preference, spot_name, spot_source, place_id, distance_m, visited) AS (
    SELECT request_id, 0, 0, '', '', NULL::BIGINT, NULL::BIGINT, []::VARCHAR[] FROM request_points
    UNION ALL
    SELECT c.* EXCLUDE (may_repeat), list_append(visited, c.spot_name)
    FROM stops s JOIN choices c ON c.request_id = s.request_id AND c.slot_no = s.slot_no + 1
    WHERE may_repeat OR c.spot_name NOT IN visited
    QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY c.preference) = 1
)
SELECT request_id, slot_no, start_time, end_time, if(preference = 0, 'wish', slot_kind) AS slot_kind,
       spot_name, spot_source, place_id, distance_m
FROM stops JOIN plan_schedules USING (request_id, slot_no)
