-- Every raw file with its kind, its metric if it is a housing download, and its arrival.
SELECT file_path, min(landed_at) AS landed_at, regexp_extract(file_path, '[^/]*$') AS name,
       CASE WHEN contains(name, 'Metro_') THEN 'housing'
            WHEN name IN ('metro_list.csv', 'region_lookup.csv', 'geo_crosswalk.csv') THEN name[:-5]
            WHEN name = 'metro_series_update.txt' THEN 'labor' ELSE 'other' END AS kind,
       CASE WHEN contains(name, 'zhvi') THEN 'home_value' WHEN contains(name, 'ZORI') THEN 'average_rent'
            WHEN contains(name, 'price_cut') THEN 'price_cut_share' ELSE name END AS metric
FROM download_lines
GROUP BY file_path
