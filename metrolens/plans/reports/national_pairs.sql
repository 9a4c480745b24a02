-- Each market row with every national row of its month, under the market's earliest name.
-- uses: dated_sales
WITH markets AS (
    SELECT *, first_value(parent_metro_region) OVER (PARTITION BY geo_id ORDER BY month, row_id) AS geo_name
    FROM dated_sales
    WHERE geo_id <> '99999'
)
SELECT m.row_id, m.geo_id, m.geo_name, month, m.price, n.price AS national_price,
       m.months_of_supply, n.months_of_supply AS national_supply
FROM markets m
JOIN (FROM dated_sales WHERE geo_id = '99999') n USING (month)
