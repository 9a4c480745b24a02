-- Every sales row with its canonical ids, its month and its price, and with NaN as null.
WITH pieces AS (
    SELECT *,
           regexp_extract(trim(period_begin, E' \t\r\n'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS iso,
           regexp_extract(trim(period_begin, E' \t\r\n'),
                          '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', ['m', 'd', 'y']) AS slashed,
           regexp_extract(regexp_replace(trim(median_sale_price, E' \t\r\n'), '[$,]', '', 'g'),
                          '^([0-9]{1,12})(?:\.([0-9]+))?(K?)$', ['whole', 'fraction', 'unit']) AS money
    FROM sales_export
), days AS (
    SELECT *, TRY_CAST(CASE
                  WHEN iso <> '' THEN iso
                  WHEN length(slashed.y) = 4 THEN concat_ws('-', slashed.y, slashed.m, slashed.d)
                  WHEN slashed.y >= '69' THEN concat_ws('-', '19' || slashed.y, slashed.m, slashed.d)
                  WHEN slashed.y <> '' THEN concat_ws('-', '20' || slashed.y, slashed.m, slashed.d)
              END AS DATE) AS period_date
    FROM pieces
)
SELECT days.* EXCLUDE (iso, slashed, money) REPLACE (
           CASE WHEN isfinite(median_dom) THEN median_dom END AS median_dom,
           CASE WHEN isfinite(months_of_supply) THEN months_of_supply END AS months_of_supply,
           CASE WHEN isfinite(new_listings) THEN new_listings END AS new_listings,
           CASE WHEN isfinite(price_drops) THEN price_drops END AS price_drops,
           CASE WHEN isfinite(price_drops_mom) THEN price_drops_mom END AS price_drops_mom,
           CASE WHEN isfinite(price_drops_yoy) THEN price_drops_yoy END AS price_drops_yoy
       ),
       CASE WHEN table_id = '1400' THEN '99999' ELSE coalesce(own.new_id, table_id) END AS geo_id,
       coalesce(parent.new_id, parent_metro_code) AS metro_id,
       CASE WHEN period_date >= DATE '0001-01-01' THEN date_trunc('month', period_date)::DATE END AS month,
       TRY_CAST(CASE WHEN money.unit = 'K' THEN money.whole || rpad(coalesce(money.fraction, ''), 3, '0')
                     ELSE money.whole END AS BIGINT) AS price,
       region_type IN ('county', 'place', 'zip code', 'neighborhood') AND parent_metro_code IS NOT NULL AS submarket
FROM days
LEFT JOIN geo_crosswalk own ON own.feed = 'sales' AND own.old_id = table_id
LEFT JOIN geo_crosswalk parent ON parent.feed = 'sales' AND parent.old_id = parent_metro_code
