-- uses: snapshot_rows
WITH figures AS (
    SELECT *, [round_even(price_drops * 100 * 100, 0) / 100]
              || [CASE WHEN x > 0 THEN floor(x * 100 * 100) ELSE trunc(floor(x * 100 * 1000) / 10) END / 100
                  FOR x IN [price_drops_mom, price_drops_yoy]] AS percentages
    FROM snapshot_rows
), worded AS (
    SELECT *, [CASE WHEN x = 0 THEN '0.0%' ELSE x::VARCHAR || '%' END FOR x IN percentages] AS shown
    FROM figures
)
SELECT row_id, geo_id, month, periods_back, region_type, parent_metro_region AS geo_name,
       price AS median_sale_price, median_dom,
       round_even(months_of_supply * 100, 0) / 100 AS months_of_supply,
       round_even(new_listings * 100, 0) / 100 AS new_listings,
       shown[1] AS price_drops,
       newest.* EXCLUDE (row_id)
FROM worded
LEFT JOIN (
    SELECT row_id, shown[2] AS price_drops_mom, shown[3] AS price_drops_yoy, new_listings_mom, new_listings_yoy,
           median_sale_price_mom, median_sale_price_yoy, median_dom_mom, median_dom_yoy,
           months_of_supply_mom, months_of_supply_yoy
    FROM worded
    WHERE place = 0
) newest USING (row_id)
