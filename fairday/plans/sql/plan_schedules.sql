-- uses: check_plan_requests
WITH RECURSIVE steps(request_id, category, day_end, slot_no, kind, starts, ends, next_start, kinds) AS (
    SELECT request_id, category, end_minute, 0, '', 0, 0, start_minute, []::VARCHAR[]
    FROM check_plan_requests JOIN plan_requests USING (request_id) WHERE status = 'ok'
    UNION ALL
    SELECT request_id, category, day_end, slot_no + 1, due, next_start, least(next_start + stay, day_end),
           next_start + stay + 20, list_append(kinds, due)
    FROM (
        SELECT *, CASE WHEN 'lunch' NOT IN kinds AND next_start BETWEEN 690 AND 810 THEN 'lunch'
                       WHEN 'cafe' NOT IN kinds AND category <> 'relax'
                            AND len([k FOR k IN kinds IF k = category]) >= 2 THEN 'cafe'
                       ELSE category END AS due,
               CASE due WHEN 'outdoor' THEN 90 WHEN 'indoor' THEN 120 WHEN 'cafe' THEN 45 ELSE 60 END AS stay
        FROM steps WHERE slot_no < 6 AND day_end - next_start >= 45
    )
)
SELECT request_id, slot_no, kind AS slot_kind, printf('%02d:%02d', starts // 60, starts % 60) AS start_time,
       printf('%02d:%02d', ends // 60, ends % 60) AS end_time, ends - starts AS stay_minutes
FROM steps
WHERE slot_no > 0
