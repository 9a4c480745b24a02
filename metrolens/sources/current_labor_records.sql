-- The monthly labor records that no later file or line supersedes.
-- uses: monthly_labor_records
SELECT *
FROM monthly_labor_records
QUALIFY row_number() OVER (
    PARTITION BY geo_id, seasonal_code, measure_code, month ORDER BY file_path DESC, line_no DESC
) = 1
