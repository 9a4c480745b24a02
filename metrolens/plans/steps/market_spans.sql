-- uses: dated_sales
SELECT geo_id, min(month) AS first_month, max(month) AS last_month, count(*) AS row_count
FROM dated_sales
WHERE geo_id IN ('26420', '99999')
GROUP BY geo_id
