-- uses: score_errors
SELECT model_version, band_low, band_high, count(*) AS n, avg(abs(miss)) AS mae, avg(miss) AS bias
FROM score_errors
JOIN (VALUES (0, 40), (40, 60), (60, 80), (80, 101)) AS bands(band_low, band_high)
    ON comfort_score >= band_low AND comfort_score < band_high
GROUP BY ALL
HAVING n >= 30
