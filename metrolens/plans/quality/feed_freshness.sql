-- uses: metro_cells, current_rates, permits_monthly, dated_sales, listed_metros
WITH ends(feed, geo_id, last_month) AS (
    SELECT metric, geo_id, max(month) FROM metro_cells WHERE amount IS NOT NULL GROUP BY metric, geo_id
    UNION ALL SELECT 'unemployment_rate', geo_id, max(month) FROM current_rates GROUP BY geo_id
    UNION ALL SELECT 'permits', geo_id, max(month) FROM permits_monthly WHERE month IS NOT NULL GROUP BY geo_id
    UNION ALL SELECT 'sales', geo_id, max(month) FROM dated_sales GROUP BY geo_id
)
SELECT feed, last_month, count(*) AS metros,
       date_diff('month', last_month, max(last_month) OVER (PARTITION BY feed))::INT AS months_behind
FROM ends
SEMI JOIN listed_metros USING (geo_id)
GROUP BY feed, last_month
