-- Each listed id once, under its smallest name.
SELECT geo_id, min(geo_name) AS geo_name
FROM metro_list
WHERE geo_id IS NOT NULL
GROUP BY geo_id
