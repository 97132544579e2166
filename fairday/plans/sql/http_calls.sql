SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at), split_part(path, '?', 1) AS route,
       CASE WHEN contains(path, '?') THEN path[strpos(path, '?') + 1:] END AS query_text,
       if(starts_with(route, '/api/share/'), '/api/share', route) AS endpoint,
       coalesce(nullif(remote_addr, ''), 'unknown') AS client
FROM access_log
