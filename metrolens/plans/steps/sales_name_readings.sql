-- uses: sales_monthly
SELECT geo_id, parent_metro_region, count(*) AS row_count, metro_name
FROM sales_monthly
JOIN sales_export USING (row_id)
GROUP BY ALL
