WITH members AS (
    SELECT line_id,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(try_cast(line AS JSON), ['id', 'created_at', 'category', 'area', 'plan_markdown'])
           ] AS texts
    FROM shared_plans
)
SELECT texts[1] AS plan_id, count(*) OVER (PARTITION BY plan_id) AS writes, line_id,
       CASE WHEN regexp_full_match(texts[2], '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(texts[2] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
       texts[3] AS category, texts[4] AS area, texts[5] AS plan_markdown
FROM members
WHERE plan_id <> ''
QUALIFY line_id = max(line_id) OVER (PARTITION BY plan_id)
