-- uses: typed_sales
SELECT row_id, price_drops_yoy, CASE WHEN points = 0 THEN '0.0%' ELSE points::VARCHAR || '%' END AS shown
FROM (
    SELECT *, CASE WHEN price_drops_yoy > 0 THEN floor(price_drops_yoy * 100 * 100)
                   ELSE trunc(floor(price_drops_yoy * 100 * 1000) / 10) END / 100 AS points
    FROM typed_sales
)
