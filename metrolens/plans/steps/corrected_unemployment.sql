-- uses: profile_figures, metro_multipliers
SELECT geo_id, unemployment_rate * multiplier AS unemployment_rate
FROM profile_figures
LEFT JOIN metro_multipliers USING (geo_id)
