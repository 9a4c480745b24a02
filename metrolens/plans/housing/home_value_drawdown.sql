-- uses: monthly_amounts
WITH homes AS (
    SELECT *, max(amount) OVER (PARTITION BY geo_id ORDER BY month) AS peak
    FROM monthly_amounts
    WHERE metric = 'home_value'
), troughs AS (
    SELECT * FROM homes QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY amount / peak, month) = 1
)
SELECT geo_id,
       (SELECT min(month) FROM homes h WHERE h.geo_id = t.geo_id AND h.amount = t.peak) AS peak_month,
       peak AS peak_value, month AS trough_month, amount / peak AS trough_ratio,
       (SELECT min(month) FROM homes h
        WHERE h.geo_id = t.geo_id AND t.amount < t.peak AND h.month > t.month AND h.amount >= t.peak) AS recovery_month
FROM troughs t
