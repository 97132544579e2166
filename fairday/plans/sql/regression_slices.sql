-- uses: score_errors, slice_members
SELECT model_version, dimension, slice_name, count(*) AS n, avg(abs(miss)) AS mae, avg(miss) AS bias,
       row_number() OVER (PARTITION BY model_version, dimension ORDER BY round(mae, 9) DESC, slice_name) AS rank_no
FROM score_errors JOIN slice_members USING (row_id)
GROUP BY model_version, dimension, slice_name
HAVING n >= 30
