-- uses: market_trends, current_sales, population_yearly
SELECT t.*, s.price AS median_sale_price, s.inventory, s.price_drops, p.population
FROM market_trends t
LEFT JOIN current_sales s ON s.geo_id = t.geo_id AND s.month = t.month
LEFT JOIN population_yearly p ON p.geo_id = t.geo_id AND p.year = year(t.month)
