-- uses: current_sales
SELECT s.geo_id, s.month, s.price, m.price AS prior_month_price, y.price AS prior_year_price
FROM current_sales s
LEFT JOIN current_sales m ON m.geo_id = s.geo_id AND m.month = s.month - INTERVAL 1 MONTH
LEFT JOIN current_sales y ON y.geo_id = s.geo_id AND y.month = s.month - INTERVAL 1 YEAR
QUALIFY s.month = max(s.month) OVER (PARTITION BY s.geo_id)
