-- uses: current_sales
SELECT geo_id, month, row_id, loaded_at, price AS median_sale_price, months_of_supply, new_listings, inventory
FROM current_sales
