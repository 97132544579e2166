-- uses: plan_schedules, plan_wish_slots, request_points, spots_by_kind, slot_keywords
WITH needs AS (
    SELECT request_id, slot_kind, count(*)::INT + 1 AS needed
    FROM plan_schedules SEMI JOIN request_points USING (request_id)
    WHERE (request_id, slot_no) NOT IN (SELECT (request_id, wish_no) FROM plan_wish_slots)
    GROUP BY ALL
), found AS (
    SELECT needs.*, keyword_no, rank_no, keyword, spot_name, provider AS spot_source, place_id, distance_m
    FROM needs JOIN slot_keywords USING (slot_kind)
    JOIN spots_by_kind s ON s.request_id = needs.request_id AND kind = keyword
    WHERE keyword_no <= 2 AND rank_no <= needed + 2
    QUALIFY keyword_no = 1 OR count(*) FILTER (keyword_no = 1) OVER (PARTITION BY needs.request_id, slot_kind) < needed
), links AS (
    SELECT needs.*, keyword_no, 0, keyword, 'nearby ' || keyword, 'link', NULL, NULL
    FROM needs JOIN slot_keywords USING (slot_kind)
    WHERE keyword_no <= needed - (SELECT count(*) FROM found f
                                  WHERE f.request_id = needs.request_id AND f.slot_kind = needs.slot_kind)
)
SELECT request_id, slot_kind,
       row_number() OVER (PARTITION BY request_id, slot_kind ORDER BY spot_source = 'link', keyword_no, rank_no)::INT
           AS candidate_no,
       needed, keyword, spot_name, spot_source, place_id, distance_m
FROM (SELECT * FROM found UNION ALL SELECT * FROM links)
