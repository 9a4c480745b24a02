-- uses: current_rates, listed_metros
SELECT later.geo_id, later.month, later.rate AS unemployment_rate, earlier.rate AS prior_year_rate
FROM current_rates later
JOIN current_rates earlier ON earlier.geo_id = later.geo_id AND earlier.month = later.month - INTERVAL 1 YEAR
WHERE later.geo_id IN (SELECT geo_id FROM listed_metros) AND round(later.rate - earlier.rate, 6) >= 2
