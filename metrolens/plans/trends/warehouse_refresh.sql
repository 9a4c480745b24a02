-- uses: permits_monthly, population_yearly, market_trends, geo_lookup
SELECT 'permits_monthly' AS table_name, count(*) AS row_count, count(DISTINCT geo_id) AS geo_count,
       min(year(month))::INT AS first_year, max(year(month))::INT AS last_year
FROM permits_monthly
UNION ALL
SELECT 'population_yearly', count(*), count(DISTINCT geo_id), min(year), max(year) FROM population_yearly
UNION ALL
SELECT 'market_trends', count(*), count(DISTINCT geo_id), min(year(month))::INT, max(year(month))::INT
FROM market_trends
UNION ALL
SELECT 'geo_lookup', count(*), count(DISTINCT geo_id), NULL, NULL FROM geo_lookup
