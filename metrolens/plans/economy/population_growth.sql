-- uses: population_yearly
WITH growth AS (
    SELECT b.geo_id, b.year, b.population - a.population AS net_change, b.population / a.population AS growth_ratio
    FROM population_yearly a
    JOIN population_yearly b ON b.geo_id = a.geo_id AND b.year = a.year + 1
    WHERE a.population > 0 AND b.population > 0
)
SELECT m.*, n.growth_ratio AS national_growth_ratio,
       (rank() OVER (PARTITION BY year ORDER BY m.growth_ratio DESC))::INT AS growth_rank
FROM growth m
LEFT JOIN (FROM growth WHERE geo_id = '99999') n USING (year)
WHERE m.geo_id <> '99999'
