-- uses: live_calls, live_comparison as compared, distribution_shift
SELECT measure, if(live_rows >= 30, 'live_predictions', 'holdout_data') AS current_source, live_rows, current_rows,
       psi, ks, shift, status, overall_status, oldest_line_id, newest_line_id
FROM distribution_shift,
     (SELECT count(*) FILTER (has_weather) AS live_rows, min(line_id) AS oldest_line_id, max(line_id) AS newest_line_id
      FROM live_calls WHERE is_recent)
