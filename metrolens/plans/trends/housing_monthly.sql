-- uses: metro_cells, listed_metros
SELECT geo_id, month, homes.region_name AS geo_name,
       homes.amount AS home_value, rents.amount AS average_rent, cuts.amount AS price_cut_share
FROM (FROM metro_cells WHERE metric = 'home_value') homes
LEFT JOIN (FROM metro_cells WHERE metric = 'average_rent') rents USING (geo_id, month)
LEFT JOIN (FROM metro_cells WHERE metric = 'price_cut_share') cuts USING (geo_id, month)
WHERE month >= DATE '2014-01-01' AND geo_id IN (SELECT geo_id FROM listed_metros)
