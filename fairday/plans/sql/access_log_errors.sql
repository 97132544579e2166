-- uses: http_calls
SELECT request_id, logged_at, method, route, query_text, status,
       CASE WHEN status = 429 THEN 'throttled' WHEN status >= 500 THEN 'server' ELSE 'client' END AS error_class,
       duration_ms, remote_addr
FROM http_calls
WHERE status >= 400
