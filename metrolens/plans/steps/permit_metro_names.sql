-- uses: permits_monthly
SELECT DISTINCT geo_id, geo_name FROM permits_monthly
