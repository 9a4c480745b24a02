-- The mean of a metro-month's positive cells, per metric.
-- uses: metro_cells
SELECT metric, geo_id, month, avg(amount) AS amount
FROM metro_cells
WHERE amount > 0
GROUP BY ALL
