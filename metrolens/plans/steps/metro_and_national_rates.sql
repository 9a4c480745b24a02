-- uses: all_unemployment_rates
SELECT geo_id, month, unemployment_rate FROM all_unemployment_rates
