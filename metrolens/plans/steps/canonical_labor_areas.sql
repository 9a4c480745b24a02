-- uses: labor_observations
SELECT area_code, count(*) AS records, coalesce(new_id, area_code) AS geo_id
FROM labor_observations
LEFT JOIN geo_crosswalk ON feed = 'labor' AND old_id = area_code
GROUP BY ALL
