-- The labor records of calendar months, under canonical ids.
-- uses: labor_observations
SELECT coalesce(c.new_id, r.area_code) AS geo_id, r.*
FROM labor_observations r
LEFT JOIN geo_crosswalk c ON c.feed = 'labor' AND c.old_id = r.area_code
WHERE r.month IS NOT NULL
