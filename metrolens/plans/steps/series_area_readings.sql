-- uses: labor_observations
SELECT series_id, count(*) AS row_count, area_code FROM labor_observations GROUP BY ALL
