-- uses: market_trends, permits_monthly, population_yearly, geo_lookup
WITH all_rows AS (
    SELECT 'market_trends' AS table_name, * FROM market_trends
    UNION ALL BY NAME SELECT 'permits_monthly' AS table_name, * FROM permits_monthly
    UNION ALL BY NAME SELECT 'population_yearly' AS table_name, * FROM population_yearly
    UNION ALL BY NAME SELECT 'geo_lookup' AS table_name, * FROM geo_lookup
), verdicts AS (
    SELECT table_name, geo_id,
           unnest(['geo_id', 'geo_name', 'home_value', 'average_rent', 'population',
                   'permit_1unit', 'permit_2unit', 'permit_3to4unit', 'permit_5plus']) AS column_name,
           unnest([length(geo_id) > 10, length(geo_name) > 50]
                  || [x <> floor(x) OR x < -2147483648 OR x > 2147483647
                      FOR x IN [home_value, average_rent, population,
                                permit_1unit, permit_2unit, permit_3to4unit, permit_5plus]]) AS misfit
    FROM all_rows
)
SELECT table_name, column_name, geo_id, count(*) AS bad_rows
FROM verdicts
WHERE misfit
GROUP BY ALL
