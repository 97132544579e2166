SELECT row_id, unnest(['city', 'season']) AS dimension,
       unnest([city, CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'winter' WHEN month(obs_date) <= 5 THEN 'spring'
                          WHEN month(obs_date) <= 8 THEN 'summer' ELSE 'autumn' END]) AS slice_name
FROM evaluation_rows
