-- uses: classification_slices
SELECT model_version, dimension, arg_min(slice_name, rank_no) AS worst_slice_name, min(accuracy) AS worst_accuracy,
       arg_max(slice_name, rank_no) AS best_slice_name, max(accuracy) AS best_accuracy,
       best_accuracy - worst_accuracy AS gap
FROM classification_slices
GROUP BY model_version, dimension
