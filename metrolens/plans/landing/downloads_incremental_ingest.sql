-- uses: download_files, judged_download_lines, download_figures
SELECT file_path, kind,
       1 + (landed_at >= '2020-08-01')::INT + (landed_at >= '2020-09-01')::INT AS load_run,
       coalesce(records, 0) AS records, coalesce(cells, 0) AS cells,
       coalesce(rejected_lines, 0) AS rejected_lines, coalesce(bad_values, 0) AS bad_values
FROM download_files
LEFT JOIN (SELECT file_path, count(*) FILTER (is_record) AS records, count(*) FILTER (NOT is_record) AS rejected_lines
           FROM judged_download_lines GROUP BY file_path) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) FILTER (kind = 'housing') AS cells,
                  count(*) FILTER (text <> '' AND amount IS NULL) AS bad_values
           FROM download_figures GROUP BY file_path) USING (file_path)
