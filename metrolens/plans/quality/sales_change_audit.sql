-- uses: current_sales
WITH statements AS (
    SELECT geo_id, month, price, unnest(['mom', 'yoy']) AS horizon, unnest([1, 12]) AS months_back,
           unnest([median_sale_price_mom, median_sale_price_yoy]) AS stated
    FROM current_sales
    WHERE price > 0
), compared AS (
    SELECT s.geo_id, s.month, horizon,
           TRY_CAST(regexp_extract(trim(replace(stated, '%', ''), E' \t\r\n'), '^-?[0-9]{1,12}(\.[0-9]+)?$') AS DOUBLE)
               AS stated_pct,
           (s.price - base.price)::DOUBLE * 100 / base.price AS computed_pct
    FROM statements s
    JOIN current_sales base ON base.geo_id = s.geo_id AND base.month = s.month - to_months(months_back)
    WHERE base.price > 0
)
SELECT * FROM compared WHERE abs(stated_pct - computed_pct) > 1
