-- uses: typed_sales
SELECT row_id, geo_id, month, region_name,
       CASE WHEN geo_id = '99999' AND coalesce(parent_metro_region, '') = '' THEN 'United States'
            ELSE parent_metro_region END AS metro_name,
       price AS median_sale_price, inventory, price_drops
FROM typed_sales
