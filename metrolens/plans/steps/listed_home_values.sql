-- The listed metros' home-value cells from 2014 on.
-- uses: metro_cells, listed_metros
SELECT geo_id, month, region_name AS geo_name, amount AS home_value
FROM metro_cells
SEMI JOIN listed_metros USING (geo_id)
WHERE metric = 'home_value' AND month >= DATE '2014-01-01'
