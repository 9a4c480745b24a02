-- uses: all_unemployment_rates
SELECT geo_id, month, unemployment_rate AS amount FROM all_unemployment_rates WHERE file_path IS NOT NULL
