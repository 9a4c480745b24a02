-- The metro-years that the regression of home-value growth is fitted on.
-- uses: housing_growth, population_growth, current_rates, permits_per_capita
SELECT 100 * ln(year_ratio) AS outcome, 100 * ln(growth_ratio) AS population_growth, unemployment,
       units_per_1000 AS construction
FROM (SELECT *, year(month) AS year FROM housing_growth WHERE metric = 'home_value' AND month(month) = 12)
JOIN population_growth USING (geo_id, year)
JOIN (SELECT geo_id, year(month) AS year, avg(rate) AS unemployment FROM current_rates GROUP BY ALL)
    USING (geo_id, year)
JOIN permits_per_capita USING (geo_id, year)
WHERE year BETWEEN 2014 AND 2019 AND year_ratio IS NOT NULL
