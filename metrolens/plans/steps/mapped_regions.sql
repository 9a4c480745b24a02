SELECT region_id, region_name, geo_id
FROM home_values_wide
JOIN (SELECT DISTINCT region_id, geo_id FROM region_lookup WHERE geo_id IS NOT NULL) USING (region_id)
WHERE contains(file_name, 'Metro_')
