-- uses: download_regions
SELECT file_name, count(*) AS regions,
       CASE WHEN contains(file_name, 'zhvi') THEN 'home_value'
            WHEN contains(file_name, 'ZORI') THEN 'average_rent'
            ELSE 'value' END AS metric
FROM download_regions
GROUP BY file_name
