-- uses: monthly_comparison as compared, distribution_shift
WITH months AS (
    SELECT part AS month_start, measure, current_rows, psi, ks, shift, status
    FROM distribution_shift WHERE current_rows >= 30
)
SELECT this.*, this.status = 'ALERT' OR (this.status = 'WATCH' AND coalesce(earlier.status, 'OK') <> 'OK') AS retrain
FROM months this
LEFT JOIN months earlier ON earlier.measure = this.measure AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
