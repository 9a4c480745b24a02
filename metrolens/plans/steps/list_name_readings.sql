SELECT geo_name, count(*) AS row_count, replace(geo_name, ' Metropolitan Statistical Area', '') AS short_name
FROM metro_list
GROUP BY geo_name
