-- uses: download_cells, metro_cells, all_unemployment_rates, market_trends, population_yearly
SELECT 'housing_unmapped' AS finding, region_id AS area_id
FROM (SELECT region_id FROM download_cells WHERE metric = 'home_value' AND region_id IS NOT NULL
      EXCEPT SELECT region_id FROM region_lookup WHERE geo_id IS NOT NULL)
UNION ALL
SELECT 'housing_unlisted', geo_id
FROM (SELECT geo_id FROM metro_cells WHERE metric = 'home_value' EXCEPT SELECT geo_id FROM metro_list)
UNION ALL
SELECT 'unemployment_unlisted', geo_id
FROM (SELECT geo_id FROM all_unemployment_rates EXCEPT SELECT geo_id FROM metro_list)
UNION ALL
SELECT 'trends_without_population', geo_id
FROM (SELECT geo_id FROM market_trends EXCEPT SELECT geo_id FROM population_yearly)
UNION ALL
SELECT 'population_without_trends', geo_id
FROM (SELECT geo_id FROM population_yearly EXCEPT SELECT geo_id FROM market_trends)
