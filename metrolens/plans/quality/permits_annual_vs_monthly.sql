-- uses: canonical_permit_records
SELECT geo_id, year,
       (sum(units) FILTER (grain = 'annual'))::BIGINT AS annual_units,
       (sum(units) FILTER (grain = 'monthly'))::BIGINT AS monthly_units,
       count(DISTINCT month_number)::INT AS months_present,
       annual_units - monthly_units AS difference
FROM canonical_permit_records
WHERE year BETWEEN 2014 AND 2019
GROUP BY geo_id, year
