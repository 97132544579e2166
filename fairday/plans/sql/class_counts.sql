-- uses: classified_rows
SELECT model_version, class_name, count(*) FILTER (label = class_name) AS support,
       count(*) FILTER (predicted = class_name) AS predictions,
       count(*) FILTER (label = class_name AND is_right) AS hits
FROM (SELECT *, unnest(['indoor', 'outdoor', 'relax']) AS class_name FROM classified_rows)
GROUP BY ALL
