-- uses: all_unemployment_rates, listed_metros
SELECT geo_id, month, replace(geo_name, ' Metropolitan Statistical Area', '') AS geo_name, unemployment_rate
FROM all_unemployment_rates
JOIN listed_metros USING (geo_id)
