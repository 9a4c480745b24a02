-- uses: current_sales
WITH complete_years AS (
    SELECT geo_id, year(month) AS year, avg(new_listings) AS monthly_mean
    FROM current_sales
    WHERE new_listings > 0
    GROUP BY ALL
    HAVING count(*) = 12
)
SELECT s.geo_id, month(s.month)::INT AS month_number, count(*)::INT AS years,
       avg(new_listings / monthly_mean) AS seasonal_index
FROM current_sales s
JOIN complete_years y ON y.geo_id = s.geo_id AND y.year = year(s.month)
GROUP BY ALL
