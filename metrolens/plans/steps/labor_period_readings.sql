-- uses: labor_observations
SELECT year, period, count(*) AS row_count, month FROM labor_observations GROUP BY ALL
