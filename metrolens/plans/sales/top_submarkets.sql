-- uses: current_sales
SELECT s.metro_id, s.month,
       (row_number() OVER (PARTITION BY s.metro_id, s.month ORDER BY s.price / base.price DESC, s.geo_id))::INT
           AS position,
       s.geo_id, s.region_name, s.price, s.price / base.price AS year_ratio
FROM current_sales s
JOIN current_sales base ON base.geo_id = s.geo_id AND base.month = s.month - INTERVAL 1 YEAR
WHERE s.submarket AND s.price > 0 AND base.price > 0
QUALIFY position <= 5
