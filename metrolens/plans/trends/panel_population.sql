-- uses: geo_lookup, population_yearly
SELECT geo_id, geo_lookup.geo_name, year, population
FROM geo_lookup
JOIN population_yearly USING (geo_id)
