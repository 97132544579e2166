-- uses: classified_rows
WITH bins AS (
    SELECT model_version, b::INT AS bin_no, count(*) AS n, avg(confidence) AS mean_confidence,
           avg(is_right::INT) AS accuracy, accuracy - mean_confidence AS gap
    FROM classified_rows JOIN range(1, 11) AS numbers(b) ON confidence > (b - 1) / 10 AND confidence <= b / 10
    GROUP BY model_version, b
)
SELECT bins.*, sum(n * abs(gap)) OVER (PARTITION BY model_version) / used AS ece
FROM bins JOIN (SELECT model_version, count(*) AS used FROM classified_rows GROUP BY ALL) USING (model_version)
