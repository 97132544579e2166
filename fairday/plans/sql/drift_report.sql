-- uses: holdout_comparison as compared, distribution_shift
SELECT measure, reference_rows, current_rows, psi, ks,
       if(scaled < 0.2, 1, least(1, 2 * list_sum([pow(-1, j - 1) * exp(-2 * pow(j * scaled, 2)) FOR j IN range(1, 101)])))
           AS ks_p_value,
       reference_mean, current_mean, shift, status, overall_status,
       CASE overall_status WHEN 'ALERT' THEN 'retrain' WHEN 'WATCH' THEN 'observe' ELSE 'none' END AS action
FROM (SELECT *, ks * sqrt(reference_rows * current_rows / (reference_rows + current_rows)) AS scaled
      FROM distribution_shift)
