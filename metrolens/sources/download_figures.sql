-- The month cells of the housing records and the values of the labor records.
-- uses: judged_download_lines
SELECT file_path, kind, metric,
       fields[list_position(headings, 'RegionID')] AS region_id,
       fields[list_position(headings, 'RegionName')] AS region_name,
       TRY_CAST(headings[place][:7] || '-01' AS DATE) AS month,
       trim(fields[place], E' \t\r\n') AS text,
       TRY_CAST(regexp_extract(text, '^-?[0-9]{1,12}(\.[0-9]+)?$') AS DOUBLE) AS amount
FROM (SELECT *, generate_subscripts(headings, 1) AS place FROM judged_download_lines WHERE is_record)
WHERE list_position(headings, headings[place]) = place
  AND CASE kind WHEN 'housing' THEN regexp_matches(headings[place], '^(19|20)[0-9]{2}-(0[1-9]|1[0-2])')
                WHEN 'labor' THEN headings[place] = 'value' END
