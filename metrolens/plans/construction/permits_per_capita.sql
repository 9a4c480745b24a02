-- uses: permits_annual, population_yearly
WITH totals AS (
    SELECT coalesce(new_id, geo_id) AS geo_id, year,
           sum(coalesce(list_sum([permit_1unit, permit_2unit, permit_3to4unit, permit_5plus]), 0))::BIGINT
               AS permit_units
    FROM permits_annual
    LEFT JOIN geo_crosswalk ON feed = 'permits' AND old_id = geo_id
    GROUP BY 1, 2
)
SELECT t.*, p.population, 1000 * permit_units / p.population AS units_per_1000,
       (p.population - earlier.population) / nullif(permit_units, 0) AS new_residents_per_unit
FROM totals t
JOIN population_yearly p ON p.geo_id = t.geo_id AND p.year = t.year
LEFT JOIN population_yearly earlier ON earlier.geo_id = t.geo_id AND earlier.year = t.year - 1
WHERE p.population > 0
