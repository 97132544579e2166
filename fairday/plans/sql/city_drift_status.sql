-- uses: city_comparison as compared, distribution_shift
SELECT part AS city, measure, reference_rows, current_rows, psi, ks, shift, status
FROM distribution_shift
WHERE reference_rows >= 30 AND current_rows >= 30
