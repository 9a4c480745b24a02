-- uses: listed_metros, demographic_profile, market_changes, median_price_comparison, supply_comparison
-- uses: permits_annual
WITH sheets AS (
    SELECT geo_id, 'demographics' AS dataset, NULL::DATE AS period_start, to_json(sheet) AS cells
    FROM demographic_profile sheet
    UNION ALL SELECT geo_id, 'marketchanges', month, to_json(sheet) FROM market_changes sheet
    UNION ALL SELECT geo_id, 'mediansales', month, to_json(sheet) FROM median_price_comparison sheet
    UNION ALL SELECT geo_id, 'monthsofsupply', month, to_json(sheet) FROM supply_comparison sheet
    UNION ALL SELECT geo_id, 'buildingpermits', year_start, to_json(sheet) FROM permits_annual sheet
), named AS (
    SELECT *, unnest(json_keys(cells)) AS column_name
    FROM sheets SEMI JOIN listed_metros USING (geo_id)
    WHERE geo_id <> '99999'
)
SELECT geo_id, dataset, period_start, column_name,
       CASE WHEN json_type(cells, column_name) <> 'VARCHAR' THEN (cells ->> column_name)::DOUBLE END AS amount,
       CASE WHEN json_type(cells, column_name) = 'VARCHAR' THEN nullif(cells ->> column_name, '') END AS text_value
FROM named
WHERE column_name NOT IN ('geo_id', 'month', 'year_start')
