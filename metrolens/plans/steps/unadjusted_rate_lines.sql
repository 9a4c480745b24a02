-- uses: labor_observations
SELECT file_path, line_no, series_id, year, period, amount FROM labor_observations WHERE series_id LIKE '__U%03'
