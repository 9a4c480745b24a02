-- The dated lines of the national unemployment download.
SELECT line_no,
       date_trunc('month', TRY_CAST(line_text[1:10] AS DATE))::DATE AS month,
       TRY_CAST(
           regexp_extract(trim(split_part(line_text, ',', 2), E' \t\r\n'), '^-?[0-9]{1,12}(\.[0-9]+)?$') AS DOUBLE
       ) AS amount
FROM national_rate_lines
WHERE regexp_matches(line_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(line_text[1:10] AS DATE) >= DATE '0001-01-01'
