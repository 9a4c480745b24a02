-- Every line below the two headers of its permit file, read by those headers.
-- uses: permit_files
WITH content AS (
    SELECT file_path, line_no,
           [trim(field, E' \t\r\n') FOR field IN string_split(replace(line_text, '     ', ''), ',')] AS fields,
           row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place
    FROM permit_lines
    WHERE trim(line_text, E' \t\r\n') <> ''
), headers AS (
    SELECT file_path,
           [trim(two.fields[i] || ' ' || replace(coalesce(one.fields[i], ''), '/', ''), E' \t\r\n')
            FOR i IN range(1, len(two.fields) + 1)] AS headings
    FROM content one
    JOIN content two USING (file_path)
    WHERE one.place = 1 AND two.place = 2
), picked AS (
    SELECT file_path, line_no, len(fields) = len(headings) AS fits,
           fields[list_position(headings, 'Date Survey')] AS survey_date,
           fields[list_position(headings, 'Code CBSA')] AS area_code,
           fields[list_position(headings, 'Name CBSA')] AS area_name,
           [TRY_CAST(regexp_extract(fields[list_position(headings, 'Units ' || size)], '^[0-9]{1,12}$') AS BIGINT)
            FOR size IN ['1-unit rep', '2-units rep', '3-4 units rep', '5+ units rep',
                         '1-unit', '2-units', '3-4 units', '5+ units']] AS counts
    FROM content
    JOIN headers USING (file_path)
    WHERE place > 2
)
SELECT permit_files.*, line_no, survey_date, area_code, area_name,
       CASE WHEN NOT fits THEN 'wrong_width' WHEN coalesce(area_code, '') = '' THEN 'no_area' ELSE 'ok' END AS status,
       counts[1] AS permit_1unit, counts[2] AS permit_2unit, counts[3] AS permit_3to4unit, counts[4] AS permit_5plus,
       counts[1:4] AS reported, counts[5:8] AS estimated
FROM picked
JOIN permit_files USING (file_path)
