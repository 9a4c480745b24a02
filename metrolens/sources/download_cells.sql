-- Every cell of the metro files in the three wide tables.
WITH cells AS (
    SELECT 'home_value' AS metric, file_name, region_id, region_name, state_name, heading, cell
    FROM home_values_wide UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^m[0-9]{4}_')))
    UNION ALL
    SELECT 'average_rent', file_name, region_id, region_name, NULL, heading, cell
    FROM rents_wide UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^m[0-9]{4}_')))
    UNION ALL
    SELECT 'price_cut_share', file_name, region_id, region_name, state_name, heading, cell
    FROM price_cuts_wide UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^m[0-9]{4}_')))
)
SELECT metric, file_name, region_id, region_name, state_name,
       make_date(heading[2:5]::INT, heading[7:8]::INT, 1) AS month,
       CASE WHEN isfinite(cell) THEN cell END AS amount
FROM cells
WHERE contains(file_name, 'Metro_')
