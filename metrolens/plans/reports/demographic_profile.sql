-- uses: listed_metros, metro_multipliers
WITH figures AS (
    SELECT a.*,
           [round_even(units / nullif(tothu_cy, 0) * 100 * 100, 0) / 100 FOR units IN [owner_cy, renter_cy, vacant_cy]]
               || [popgrw10cy, floor(unemprt_cy * multiplier * 10) / 10] AS percentages
    FROM geo_attributes a
    LEFT JOIN metro_multipliers m ON m.geo_id = std_geography_id
    WHERE std_geography_id IN (SELECT geo_id FROM listed_metros)
), worded AS (
    SELECT *, [CASE WHEN x = 0 THEN '0.0%' WHEN isfinite(x) THEN x::VARCHAR || '%' END FOR x IN percentages] AS shown
    FROM figures
)
SELECT std_geography_id AS geo_id, std_geography_name AS geo_name,
       totpop_cy AS total_population, tothu_cy AS total_housing_units,
       shown[1] AS owner_rate, shown[2] AS renter_rate, shown[3] AS vacancy_rate,
       shown[4] AS population_growth, shown[5] AS unemployment_rate,
       CASE WHEN isfinite(medhinc_cy) THEN format('${:,}', round_even(medhinc_cy, 0)::BIGINT) END
           AS median_household_income
FROM worded
