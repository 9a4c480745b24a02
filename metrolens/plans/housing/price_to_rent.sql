-- uses: monthly_amounts
WITH ratios AS (
    SELECT geo_id, month, homes.amount / (12 * rents.amount) AS ratio
    FROM monthly_amounts homes
    JOIN monthly_amounts rents USING (geo_id, month)
    WHERE homes.metric = 'home_value' AND rents.metric = 'average_rent'
)
SELECT m.geo_id, month, m.ratio AS price_to_rent,
       (rank() OVER (PARTITION BY month ORDER BY m.ratio))::INT AS month_rank,
       n.ratio AS national_price_to_rent
FROM ratios m
LEFT JOIN (FROM ratios WHERE geo_id = '99999') n USING (month)
WHERE m.geo_id <> '99999'
