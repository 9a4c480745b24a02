-- uses: current_sales
SELECT a.geo_id, a.month, a.metro_id, a.region_type, a.price, m.price AS metro_price, a.price / m.price AS price_ratio,
       (rank() OVER (siblings ORDER BY a.price) - 1) / count(*) OVER siblings AS cheaper_share
FROM current_sales a
LEFT JOIN current_sales m ON m.geo_id = a.metro_id AND m.month = a.month AND m.price > 0
WHERE a.submarket AND a.price > 0
WINDOW siblings AS (PARTITION BY a.metro_id, a.region_type, a.month)
