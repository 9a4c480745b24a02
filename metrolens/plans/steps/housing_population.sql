-- uses: listed_home_values, population_yearly
SELECT DISTINCT geo_id, h.geo_name, year, population FROM listed_home_values h JOIN population_yearly USING (geo_id)
