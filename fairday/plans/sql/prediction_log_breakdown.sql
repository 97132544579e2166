-- uses: ingest_prediction_log
WITH items AS (
    SELECT 'kind' AS dimension, kind AS item, count(*) AS n, n / sum(n) OVER () AS share
    FROM ingest_prediction_log GROUP BY kind
    UNION ALL
    SELECT 'category', name, count(category),
           coalesce(count(category) / (SELECT nullif(count(category), 0) FROM ingest_prediction_log), 0)
    FROM unnest(['indoor', 'outdoor', 'relax']) AS c(name) LEFT JOIN ingest_prediction_log ON category = name
    GROUP BY name
)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY n DESC, item)::INT AS rank_no FROM items
