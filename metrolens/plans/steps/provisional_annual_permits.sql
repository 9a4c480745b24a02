-- uses: permits_annual, monthly_permit_sums
SELECT * FROM permits_annual WHERE year < 2020
UNION ALL
SELECT area_code, year, DATE '2020-01-01', * EXCLUDE (area_code, year) FROM monthly_permit_sums WHERE year = 2020
