WITH split AS (
    SELECT file_path, line_no, string_split(line_text, chr(9)) AS raw,
           [trim(field, E' \t\r\n') FOR field IN string_split(line_text, chr(9))] AS fields
    FROM labor_lines
)
SELECT file_path, line_no,
       fields[1] AS series_id,
       substr(fields[1], 3, 1) AS seasonal_code,
       substr(fields[1], 6, 2) AS state_code,
       substr(fields[1], 8, 5) AS area_code,
       right(fields[1], 2) AS measure_code,
       TRY_CAST(fields[2] AS INT) AS year,
       fields[3] AS period,
       CASE WHEN regexp_full_match(fields[3], 'M(0[1-9]|1[0-2])')
            THEN make_date(TRY_CAST(fields[2] AS INT), fields[3][2:]::INT, 1) END AS month,
       TRY_CAST(regexp_extract(fields[4], '^-?[0-9]{1,12}(\.[0-9]+)?$') AS DOUBLE) AS amount,
       CASE WHEN len(raw) = 4 THEN 'n/a' ELSE trim(array_to_string(raw[5:], chr(9)), E' \t\r\n') END AS footnotes,
       len(raw) = 4 AS repaired
FROM split
WHERE len(fields) >= 4 AND regexp_full_match(fields[2], '(19|20)[0-9]{2}')
