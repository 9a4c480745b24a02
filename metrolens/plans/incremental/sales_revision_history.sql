-- uses: dated_sales
WITH openers AS (
    SELECT *
    FROM dated_sales
    WINDOW arrivals AS (PARTITION BY geo_id, month ORDER BY loaded_at, row_id)
    QUALIFY row_number() OVER arrivals = 1
         OR lag(price) OVER arrivals IS DISTINCT FROM price
         OR lag(inventory) OVER arrivals IS DISTINCT FROM inventory
)
SELECT geo_id, month, (row_number() OVER versions)::INT AS version, price AS median_sale_price, inventory,
       loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to
FROM openers
WINDOW versions AS (PARTITION BY geo_id, month ORDER BY loaded_at, row_id)
