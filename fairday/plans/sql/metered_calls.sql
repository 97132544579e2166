-- uses: http_calls
SELECT *, date_trunc('minute', logged_at) AS window_start,
       CASE endpoint WHEN '/api/forecast' THEN 20 WHEN '/api/plan' THEN 20 WHEN '/api/week' THEN 15
                     WHEN '/api/compare' THEN 30 ELSE 60 END AS quota,
       row_number() OVER (PARTITION BY client, endpoint, window_start ORDER BY logged_at, request_id) AS call_no
FROM http_calls
WHERE starts_with(endpoint, '/api/') AND endpoint NOT IN ('/api/health', '/api/openapi.json')
