-- uses: monthly_permit_units
SELECT later.geo_id, count(*)::INT AS months_compared,
       sum(earlier.units)::BIGINT AS units_2019, sum(later.units)::BIGINT AS units_2020,
       sum(later.units) / nullif(sum(earlier.units), 0) AS growth_ratio
FROM monthly_permit_units later
JOIN monthly_permit_units earlier ON earlier.geo_id = later.geo_id AND earlier.month = later.month - INTERVAL 1 YEAR
WHERE year(later.month) = 2020
GROUP BY ALL
