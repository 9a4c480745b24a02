-- uses: metro_cells, current_rates
WITH observed AS (
    SELECT metric, geo_id, month FROM metro_cells WHERE amount IS NOT NULL
    UNION
    SELECT 'unemployment_rate', geo_id, month FROM current_rates
), steps AS (
    SELECT *, lag(month) OVER (PARTITION BY metric, geo_id ORDER BY month) AS previous FROM observed
)
SELECT metric, geo_id, (previous + INTERVAL 1 MONTH)::DATE AS gap_start, (month - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', previous, month) - 1)::INT AS months_missing
FROM steps
WHERE date_diff('month', previous, month) > 1
