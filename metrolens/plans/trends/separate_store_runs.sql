-- uses: listed_metros, permits_monthly, population_yearly, market_trends, demographic_profile
SELECT geo_id,
       (SELECT count(*) FROM permits_monthly own WHERE own.geo_id = listed.geo_id) AS permit_rows,
       (SELECT count(*) FROM population_yearly own WHERE own.geo_id = listed.geo_id) AS population_rows,
       (SELECT count(*) FROM market_trends own WHERE own.geo_id = listed.geo_id) AS trend_rows,
       unemployment_rate
FROM listed_metros listed LEFT JOIN demographic_profile USING (geo_id)
