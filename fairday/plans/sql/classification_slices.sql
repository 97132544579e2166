-- uses: classified_rows, slice_members
WITH classes AS (
    SELECT model_version, dimension, slice_name, count(*) AS n, avg(is_right::INT) AS accuracy,
           2 * count(*) FILTER (is_right AND label = name)
               / nullif(count(*) FILTER (label = name) + count(*) FILTER (predicted = name), 0) AS f1
    FROM classified_rows JOIN slice_members USING (row_id), unnest(['indoor', 'outdoor', 'relax']) AS c(name)
    GROUP BY model_version, dimension, slice_name, name
)
SELECT model_version, dimension, slice_name, n, accuracy, avg(f1) AS macro_f1,
       row_number() OVER (PARTITION BY model_version, dimension ORDER BY accuracy, slice_name) AS rank_no
FROM classes
WHERE n >= 30
GROUP BY model_version, dimension, slice_name, n, accuracy
