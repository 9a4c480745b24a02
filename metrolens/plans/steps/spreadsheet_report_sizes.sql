-- uses: market_report_export
SELECT dataset, coalesce(sum(row_count), 0)::BIGINT AS row_count
FROM unnest(['demographics', 'marketchanges', 'mediansales', 'monthsofsupply', 'buildingpermits']) AS d(dataset)
LEFT JOIN market_report_export USING (dataset)
GROUP BY dataset
