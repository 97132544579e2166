-- uses: http_calls, stream_shared_plan_store
WITH opened AS (
    SELECT string_split(route, '/')[-1] AS plan_id, count(*) AS opens
    FROM http_calls WHERE regexp_full_match(route, '(/api)?/share/[^/]+') GROUP BY ALL
)
SELECT plan_id, opens, line_id IS NOT NULL AS found, line_id, created_at, category, area, plan_markdown
FROM opened LEFT JOIN stream_shared_plan_store USING (plan_id)
