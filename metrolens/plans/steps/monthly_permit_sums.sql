-- uses: canonical_permit_records
SELECT area_code, year, first(area_name ORDER BY month_number, file_path, line_no) AS area_name,
       sum(permit_1unit)::BIGINT AS permit_1unit, sum(permit_2unit)::BIGINT AS permit_2unit,
       sum(permit_3to4unit)::BIGINT AS permit_3to4unit, sum(permit_5plus)::BIGINT AS permit_5plus
FROM canonical_permit_records
WHERE grain = 'monthly'
GROUP BY area_code, year
