-- uses: canonical_permit_records
SELECT area_code AS geo_id, year, make_date(year, 1, 1) AS year_start, area_name AS geo_name,
       permit_1unit, permit_2unit, permit_3to4unit, permit_5plus
FROM canonical_permit_records
WHERE grain = 'annual' AND year BETWEEN 2003 AND 2019
UNION ALL
SELECT area_code, 2020, DATE '2020-01-01', first(area_name ORDER BY month_number, file_path, line_no),
       sum(permit_1unit)::BIGINT, sum(permit_2unit)::BIGINT, sum(permit_3to4unit)::BIGINT, sum(permit_5plus)::BIGINT
FROM canonical_permit_records
WHERE grain = 'monthly' AND year = 2020 AND unbroken
GROUP BY area_code
