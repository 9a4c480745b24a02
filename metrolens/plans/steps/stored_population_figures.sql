-- uses: population_yearly
SELECT geo_id, year, population FROM population_yearly
