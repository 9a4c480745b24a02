-- uses: dated_sales
SELECT m.row_id, n.row_id AS national_row_id, m.geo_id, month, m.price AS market_value, n.price AS national_value
FROM dated_sales m
JOIN dated_sales n USING (month)
WHERE m.region_type = 'metro' AND m.geo_id <> '99999' AND n.geo_id = '99999'
  AND n.loaded_at BETWEEN m.loaded_at - INTERVAL 45 DAY AND m.loaded_at + INTERVAL 45 DAY
