-- uses: listed_metros, demographic_profile, market_changes, median_price_comparison, supply_comparison
-- uses: permits_annual
WITH written AS (
    SELECT geo_id, 'demographics' AS dataset FROM demographic_profile
    UNION ALL SELECT geo_id, 'marketchanges' FROM market_changes
    UNION ALL SELECT geo_id, 'mediansales' FROM median_price_comparison
    UNION ALL SELECT geo_id, 'monthsofsupply' FROM supply_comparison
    UNION ALL SELECT geo_id, 'buildingpermits' FROM permits_annual
), expected AS (
    SELECT geo_id,
           unnest(['demographics', 'marketchanges', 'mediansales', 'monthsofsupply', 'buildingpermits']) AS dataset
    FROM listed_metros
    WHERE geo_id <> '99999'
)
SELECT geo_id, dataset, count(written.geo_id) AS row_count
FROM expected
LEFT JOIN written USING (geo_id, dataset)
GROUP BY ALL
