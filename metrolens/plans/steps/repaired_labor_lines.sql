-- uses: labor_observations
SELECT file_path, line_no, series_id, amount, footnotes FROM labor_observations WHERE repaired
