-- uses: check_plan_requests, plan_schedules
WITH lists AS (
    SELECT request_id,
           [regexp_replace(p, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
            FOR p IN regexp_split_to_array(wishes, '[,/\n、，／]')] AS pieces,
           list_slice([p FOR p IN pieces IF p <> ''], 1, 4) AS kept
    FROM plan_requests JOIN check_plan_requests USING (request_id) WHERE status = 'ok'
), numbered AS (
    SELECT request_id, generate_subscripts(kept, 1)::INT AS wish_no, unnest(kept) AS wish FROM lists
)
SELECT w.*, slot_no IS NOT NULL AS placed, start_time, end_time, slot_kind AS replaced_kind
FROM numbered w LEFT JOIN plan_schedules s ON s.request_id = w.request_id AND slot_no = wish_no
