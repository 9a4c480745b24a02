SELECT DISTINCT region_id, geo_id FROM region_lookup WHERE region_id IS NOT NULL AND geo_id IS NOT NULL
