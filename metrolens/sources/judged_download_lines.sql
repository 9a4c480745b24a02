-- Every line below the header of a file of a known kind, with its fields and whether it is a record.
-- uses: download_files
WITH content AS (
    SELECT file_path, line_no, kind, metric, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS line
    FROM download_lines JOIN download_files USING (file_path)
    WHERE kind <> 'other' AND trim(line, E' \t\r\n') <> ''
), split AS (
    SELECT *, CASE WHEN kind = 'labor' THEN string_split(line, chr(9))
                   WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
                   THEN [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                         FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM content
), headers AS (
    SELECT file_path, line_no AS header_no, [trim(field, E' \t\r\n') FOR field IN fields] AS headings
    FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_path)
), body AS (
    SELECT file_path, line_no, kind, metric, headings,
           CASE WHEN kind = 'labor' AND len(fields) > len(headings)
                THEN fields[:len(headings) - 1] || [array_to_string(fields[len(headings):], chr(9))]
                ELSE fields END AS fields
    FROM split JOIN headers USING (file_path)
    WHERE line_no > header_no
)
SELECT *, coalesce(CASE WHEN kind = 'labor'
    THEN list_count([fields[list_position(headings, needed)] FOR needed IN ['series_id', 'period', 'value']]) = 3
         AND regexp_full_match(trim(fields[list_position(headings, 'year')], E' \t\r\n'), '(19|20)[0-9]{2}')
    ELSE len(fields) <= len(headings) END, false) AS is_record
FROM body
