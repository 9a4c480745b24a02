SELECT value, count(*) AS row_count,
       TRY_CAST(regexp_extract(trim(value, E' \t\r\n'), '^[0-9]{1,12}$') AS BIGINT) AS as_count,
       TRY_CAST(regexp_extract(trim(value, E' \t\r\n'), '^-?[0-9]{1,12}(\.[0-9]+)?$') AS DOUBLE) AS as_number
FROM (SELECT string_split(line_text, chr(9))[4] AS value FROM labor_lines)
GROUP BY value
