-- uses: metered_calls
SELECT client, endpoint, window_start, quota, count(*) AS calls, count(*) FILTER (call_no <= quota) AS allowed_calls,
       count(*) FILTER (call_no > quota) AS denied_calls
FROM metered_calls
GROUP BY client, endpoint, window_start, quota
