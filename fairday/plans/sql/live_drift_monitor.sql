-- uses: stream_live_drift
SELECT * EXCLUDE (oldest_line_id, newest_line_id) FROM stream_live_drift
