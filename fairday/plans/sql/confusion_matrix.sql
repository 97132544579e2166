-- uses: classified_rows
SELECT model_version, t.name AS label, p.name AS predicted,
       count(*) FILTER (r.label = t.name AND r.predicted = p.name) AS n
FROM classified_rows r, unnest(['indoor', 'outdoor', 'relax']) AS t(name), unnest(['indoor', 'outdoor', 'relax']) AS p(name)
GROUP BY model_version, t.name, p.name
