-- uses: metered_calls
WITH comparisons AS (
    SELECT *, [p FOR p IN string_split(query_text, '&') IF split_part(p, '=', 1) = 'refresh'] AS parameters,
           coalesce(parameters[1] = 'refresh=1', false) AS is_refresh
    FROM metered_calls WHERE route = '/api/compare'
)
SELECT request_id, client, window_start, is_refresh,
       CASE WHEN call_no > 30 THEN 'denied_main'
            WHEN is_refresh AND row_number() OVER (PARTITION BY client, window_start, is_refresh ORDER BY call_no) > 2
            THEN 'denied_refresh' ELSE 'allowed' END AS decision
FROM comparisons
