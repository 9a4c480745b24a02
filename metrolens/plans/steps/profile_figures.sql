SELECT std_geography_id AS geo_id, std_geography_name AS geo_name, totpop_cy AS total_population,
       owner_cy AS owned_units, renter_cy AS rented_units, vacant_cy AS vacant_units, tothu_cy AS total_housing_units,
       CASE WHEN isfinite(popgrw10cy) THEN popgrw10cy END AS population_growth,
       CASE WHEN isfinite(unemprt_cy) THEN unemprt_cy END AS unemployment_rate,
       CASE WHEN isfinite(medhinc_cy) THEN medhinc_cy END AS median_household_income
FROM geo_attributes
