-- uses: housing_monthly, unemployment_monthly, permits_monthly, sales_monthly
WITH measured AS (
    SELECT 'housing_monthly' AS dataset, geo_id, month, home_value AS measure FROM housing_monthly
    UNION ALL SELECT 'unemployment_monthly', geo_id, month, unemployment_rate FROM unemployment_monthly
    UNION ALL SELECT 'permits_monthly', geo_id, month, permit_1unit FROM permits_monthly
    UNION ALL SELECT 'sales_monthly', geo_id, month, median_sale_price FROM sales_monthly
)
SELECT dataset, geo_id, month, count(*) AS row_count, count(DISTINCT [measure]) > 1 AS conflicting
FROM measured
WHERE geo_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
