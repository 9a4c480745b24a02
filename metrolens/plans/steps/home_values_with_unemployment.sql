-- uses: listed_home_values, unemployment_monthly
SELECT h.*, unemployment_rate FROM listed_home_values h JOIN unemployment_monthly USING (geo_id, month)
