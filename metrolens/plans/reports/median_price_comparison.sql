-- uses: national_pairs
SELECT geo_id, geo_name, month, price AS market_value, national_price AS national_value
FROM national_pairs
