-- uses: metered_calls
SELECT request_id, client, endpoint, quota, call_no <= quota AS allowed, greatest(quota - call_no, 0)::INT AS remaining,
       ((epoch_us(window_start) + 60000000 - epoch_us(logged_at)) // 1000000 + 1)::INT AS reset_seconds
FROM metered_calls
