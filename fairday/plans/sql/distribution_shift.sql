-- PSI, KS and means per part and measure of the table compared(part, measure, is_reference, value).
WITH sides AS (
    SELECT part, measure, list(value ORDER BY value) FILTER (is_reference) AS sorted,
           count(*) FILTER (is_reference) AS reference_rows, count(*) FILTER (NOT is_reference) AS current_rows,
           avg(value) FILTER (is_reference) AS reference_mean, avg(value) FILTER (NOT is_reference) AS current_mean
    FROM compared GROUP BY ALL HAVING reference_rows > 0 AND current_rows > 0
), deciles AS (
    SELECT part, measure, (reference_rows - 1) * step AS tenths,
           sorted[tenths // 10 + 1] AS below, sorted[(tenths + 9) // 10 + 1] AS above,
           below + (above - below) * (tenths % 10 / 10) AS edge
    FROM sides, range(11) AS steps(step)
), bins AS (
    SELECT part, measure, if(lag(edge) OVER ascending IS NULL, '-inf'::DOUBLE, edge) AS low,
           if(lead(edge, 2) OVER ascending IS NULL, 'inf'::DOUBLE, lead(edge) OVER ascending) AS high
    FROM (SELECT DISTINCT part, measure, edge FROM deciles)
    WINDOW ascending AS (PARTITION BY part, measure ORDER BY edge)
    QUALIFY lead(edge) OVER ascending IS NOT NULL
), shares AS (
    SELECT part, measure,
           greatest(avg((value >= low AND value < high)::INT) FILTER (is_reference), 1e-6) AS r,
           greatest(avg((value >= low AND value < high)::INT) FILTER (NOT is_reference), 1e-6) AS c
    FROM bins JOIN compared USING (part, measure) GROUP BY part, measure, low
), stability AS (
    SELECT part, measure, sum((c - r) * ln(c / r)) AS psi FROM shares GROUP BY ALL
), running AS (
    SELECT part, measure, sum(is_reference::INT) OVER ascending AS r, sum((NOT is_reference)::INT) OVER ascending AS c
    FROM compared WINDOW ascending AS (PARTITION BY part, measure ORDER BY value)
), distances AS (
    SELECT part, measure, max(abs(r * current_rows - c * reference_rows) / (reference_rows * current_rows)) AS ks
    FROM running JOIN (SELECT * EXCLUDE (sorted) FROM sides) USING (part, measure) GROUP BY ALL
), graded AS (
    SELECT part, measure, reference_rows, current_rows, coalesce(psi, 0) AS psi, ks, reference_mean, current_mean,
           current_mean - reference_mean AS shift,
           CASE WHEN psi >= 0.25 OR ks >= 0.2 THEN 3 WHEN psi >= 0.1 THEN 2 ELSE 1 END AS grade
    FROM sides JOIN distances USING (part, measure) LEFT JOIN stability USING (part, measure)
)
SELECT * EXCLUDE (grade), ['OK', 'WATCH', 'ALERT'][grade] AS status,
       ['OK', 'WATCH', 'ALERT'][max(grade) OVER (PARTITION BY part)] AS overall_status
FROM graded
