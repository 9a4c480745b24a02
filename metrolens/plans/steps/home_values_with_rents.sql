-- uses: listed_home_values, metro_cells
SELECT h.*, rents.amount AS average_rent
FROM listed_home_values h
LEFT JOIN (FROM metro_cells WHERE metric = 'average_rent') rents USING (geo_id, month)
