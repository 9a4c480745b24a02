-- uses: geo_lookup, population_yearly
SELECT *, geo_id IN (SELECT geo_id FROM population_yearly) AS has_population FROM geo_lookup
