-- uses: metro_cells, monthly_amounts, population_yearly
WITH states AS (
    SELECT geo_id, min(state_name) AS state_name FROM metro_cells WHERE metric = 'home_value' GROUP BY geo_id
)
SELECT state_name, month, count(*) AS metros, sum(p.population)::BIGINT AS population,
       sum(amount * p.population) / sum(p.population) AS home_value
FROM monthly_amounts a
JOIN states USING (geo_id)
JOIN population_yearly p ON p.geo_id = a.geo_id AND p.year = year(month)
WHERE metric = 'home_value' AND a.geo_id <> '99999' AND state_name IS NOT NULL AND p.population > 0
GROUP BY state_name, month
