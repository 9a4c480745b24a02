-- uses: market_changes
SELECT geo_id, month, COLUMNS('_(mom|yoy)$')
FROM market_changes
QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY month DESC, row_id DESC) = 1
