-- uses: parsed_permit_lines
SELECT file_path, line_no, grain, year, month_number, status,
       area_code, area_name, permit_1unit, permit_2unit, permit_3to4unit, permit_5plus
FROM parsed_permit_lines
WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_path, line_no, grain, year, month_number, status
FROM parsed_permit_lines
WHERE status <> 'ok'
