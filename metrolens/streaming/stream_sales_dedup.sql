-- uses: dated_sales
SELECT DISTINCT geo_id, month, price AS median_sale_price, median_dom, months_of_supply, new_listings, price_drops,
       inventory
FROM dated_sales
