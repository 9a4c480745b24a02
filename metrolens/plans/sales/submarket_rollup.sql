-- uses: current_sales
SELECT metro_id, region_type, month, count(*) AS regions,
       sum(s.inventory)::BIGINT AS inventory, sum(s.new_listings) AS new_listings,
       median(price::DOUBLE) FILTER (price > 0) AS median_price,
       sum(price * s.new_listings) FILTER (price > 0 AND s.new_listings > 0)
           / sum(s.new_listings) FILTER (price > 0 AND s.new_listings > 0) AS weighted_price
FROM current_sales s
WHERE submarket
GROUP BY metro_id, region_type, month
