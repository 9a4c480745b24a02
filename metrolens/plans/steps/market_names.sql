-- uses: dated_sales
SELECT geo_id, first(parent_metro_region ORDER BY month, row_id) AS geo_name FROM dated_sales GROUP BY geo_id
