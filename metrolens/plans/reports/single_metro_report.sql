-- uses: listed_metros, median_price_comparison, supply_comparison, permits_annual
WITH points AS (
    SELECT geo_id, 'mediansales' AS dataset, unnest(['market', 'nation']) AS series, month AS period_start,
           unnest([market_value, national_value])::DOUBLE AS amount
    FROM median_price_comparison
    UNION ALL
    SELECT geo_id, 'monthsofsupply', unnest(['market', 'nation']), month, unnest([market_value, national_value])
    FROM supply_comparison
    UNION ALL
    SELECT geo_id, 'buildingpermits', unnest(['permit_1unit', 'permit_2unit', 'permit_3to4unit', 'permit_5plus']),
           year_start, unnest([permit_1unit, permit_2unit, permit_3to4unit, permit_5plus])
    FROM permits_annual
)
SELECT dataset, series, period_start, amount
FROM points
SEMI JOIN listed_metros USING (geo_id)
WHERE geo_id = '26420'
